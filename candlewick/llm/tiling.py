"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), over token hashes."""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from candlewick.llm.words import lengths_to_offsets

_HASH_BASE = np.int64(0x2545F4914F6CDD1D)
_INITIAL_SEARCH_LENGTH = 16

# Sentinel for tokens omitted from a text, which prevents tiles from spanning the gap.
GAP_TOKEN = 0


class Tile(NamedTuple):
    """A run of matching tokens, with its start offsets in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def compute_rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of every window of ``width`` tokens."""
    hashes = np.zeros(max(len(tokens) - width + 1, 0), np.int64)
    for offset in range(width):
        hashes *= _HASH_BASE
        hashes += tokens[offset : offset + len(hashes)]
    return hashes


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


class _TokenSequence:
    """A token sequence with a mask of unmarked tokens (those not yet covered by a tile)."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        marked_cumsum = lengths_to_offsets(~self.free)
        starts = np.flatnonzero(
            marked_cumsum[width:] == marked_cumsum[: max(len(marked_cumsum) - width, 0)]
        )
        return starts, compute_rolling_hashes(self.tokens, width)[starts]


def _find_maximal_matches(
    pattern: _TokenSequence, text: _TokenSequence, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for unmarked matches of length >= ``width``."""
    starts_by_hash = defaultdict(list)
    for pattern_start, window_hash in zip(
        *(array.tolist() for array in pattern.free_windows(width))
    ):
        starts_by_hash[window_hash].append(pattern_start)
    text_starts, hashes = text.free_windows(width)
    in_pattern = np.isin(hashes, np.fromiter(starts_by_hash, np.int64))
    end_by_diagonal = {}
    for text_start, window_hash in zip(
        text_starts[in_pattern].tolist(), hashes[in_pattern].tolist()
    ):
        for pattern_start in starts_by_hash[window_hash]:
            if text_start < end_by_diagonal.get(text_start - pattern_start, 0):
                continue
            max_len = min(
                len(pattern.tokens) - pattern_start, len(text.tokens) - text_start
            )
            pattern_span = slice(pattern_start, pattern_start + max_len)
            text_span = slice(text_start, text_start + max_len)
            is_match = (
                pattern.tokens[pattern_span] == text.tokens[text_span]
            ) & pattern.free[pattern_span]
            is_match &= text.free[text_span]
            length = max_len if is_match.all() else int(is_match.argmin())
            end_by_diagonal[text_start - pattern_start] = text_start + length
            if length >= width:
                yield -length, pattern_start, text_start


def find_greedy_tiles(
    pattern_tokens: np.ndarray, text_tokens: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to ``min_length``.

    Tiles never overlap in either sequence and may appear in any order. Ties are broken by the
    earliest start in the pattern, then the earliest start in the text.
    """
    pattern = _TokenSequence(pattern_tokens)
    text = _TokenSequence(text_tokens)
    tiles = []
    width = max(min_length, _INITIAL_SEARCH_LENGTH)
    while True:
        heap = sorted(_find_maximal_matches(pattern, text, width))
        while heap:
            neg_len, pattern_start, text_start = heapq.heappop(heap)
            pattern_span = slice(pattern_start, pattern_start - neg_len)
            text_span = slice(text_start, text_start - neg_len)
            unmarked = pattern.free[pattern_span] & text.free[text_span]
            if unmarked.all():
                pattern.free[pattern_span] = text.free[text_span] = False
                tiles.append(Tile(pattern_start, text_start, -neg_len))
            elif unmarked.any():
                for start, end in find_true_runs(unmarked).tolist():
                    if end - start >= width:
                        heapq.heappush(
                            heap,
                            (start - end, pattern_start + start, text_start + start),
                        )
        if width == min_length or pattern.free.sum() < min_length:
            return tiles
        width = max(min_length, width // 2)


def compute_coverages(
    patterns: Iterable[np.ndarray], text: np.ndarray, min_length: int
) -> Iterator[float]:
    """Yield the fraction of each pattern covered by tiles matched in ``text``.

    The text is indexed once, and each pattern is tiled only against tokens that could match it.
    This avoids a cost quadratic in text length when the text contains thousands of patterns.
    """
    text_hashes = compute_rolling_hashes(text, min_length)
    sort_order = np.argsort(text_hashes)
    for pattern in patterns:
        pattern_hashes = np.unique(compute_rolling_hashes(pattern, min_length))
        ranges = zip(
            *(
                np.searchsorted(text_hashes, pattern_hashes, side, sort_order)
                for side in ("left", "right")
            )
        )
        starts = np.concatenate(
            [sort_order[:0], *(sort_order[left:right] for left, right in ranges)]
        )
        positions = np.unique(starts[:, None] + np.arange(min_length))
        candidate_tokens = np.insert(
            text[positions], np.flatnonzero(np.diff(positions) > 1) + 1, GAP_TOKEN
        )
        yield sum(
            tile.length
            for tile in find_greedy_tiles(pattern, candidate_tokens, min_length)
        ) / len(pattern)
