"""Longest common subsequence (LCS) of two arrays, in linear memory (Hirschberg, 1975)."""

import numpy as np


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:size] != right[:size])
    return int(mismatches[0]) if len(mismatches) else size


def _align(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mask = np.ones(len(left), bool)
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    middle = slice(prefix_len, len(left) - suffix_len)
    left = left[middle]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) == 0 or len(right) == 0:
        mask[middle] = False
    elif len(left) == 1:
        mask[middle] = left[0] in right
    else:
        upper, lower = np.array_split(left, 2)
        split = np.argmax(
            _lcs_lengths(upper, right) + _lcs_lengths(lower[::-1], right[::-1])[::-1]
        )
        mask[middle] = np.concatenate(
            [_align(upper, right[:split]), _align(lower, right[split:])]
        )
    return mask


def compute_lcs_mask(left: list[int], right: list[int]) -> np.ndarray:
    """Return a boolean mask of the positions in ``left`` that belong to an LCS with ``right``."""
    common = set(left).intersection(right)
    mask = np.array([value in common for value in left], bool)
    filtered = (
        [value for value in sequence if value in common] for sequence in (left, right)
    )
    mask[mask.copy()] = _align(*map(np.array, filtered))
    return mask
