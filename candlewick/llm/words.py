"""Vectorised tokenization of text batches into flat word and line arrays, avoiding per-word loops."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_NEWLINE = pa.scalar("\n", pa.large_string())
_EMPTY_STRING = pa.scalar("", pa.large_string())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_utf8_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def matches(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a mask of strings that contain a regex match. Runs in linear time."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def ends_sentence(words: pa.Array) -> np.ndarray:
    """Return a mask of words ending in terminal punctuation, ignoring closing quotes or brackets."""
    last_char = pc.utf8_slice_codeunits(pc.utf8_rtrim(words, "\"')]”’»"), -1)
    return pc.is_in(last_char, pa.array([*".!?…。！？"], last_char.type)).to_numpy(
        zero_copy_only=False
    )


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase the words and strip everything except letters, combining marks and digits."""
    lowered = pc.replace_substring(pc.utf8_lower(words), "ß", "ss")
    needs_stripping = pc.invert(pc.utf8_is_alnum(lowered))
    stripped = pc.replace_substring_regex(
        lowered.filter(needs_stripping), r"[^\pL\pM\pN]+", ""
    )
    return pc.replace_with_mask(lowered, needs_stripping, stripped)


class TokenizedBatch:
    """A batch of texts split into words on ASCII whitespace and into lines on line feeds.

    Words and lines are indexed across the whole batch, including blank lines. For word index ``w``,
    ``vocabulary[ids[w]]`` is the word, ``line_of[w]`` its line and ``text_of[w]`` its text.
    """

    def __init__(self, texts: pa.LargeStringArray):
        terminated_texts = pc.binary_join_element_wise(texts, _EMPTY_STRING, _NEWLINE)
        self.n_texts = len(texts)
        self.data, self._text_offsets = to_utf8_buffers(terminated_texts)

        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        encoded = _from_utf8_buffers(
            self.data[is_word_byte], lengths_to_offsets(self._ends - self._starts)
        )
        encoded = encoded.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

        self.line_offsets = np.concatenate([[0], np.flatnonzero(self.data == 0x0A) + 1])
        self.n_lines = len(self.line_offsets) - 1
        self.first_line = np.searchsorted(self.line_offsets, self._text_offsets)
        self.first_word = np.searchsorted(self._starts, self.line_offsets)

    @cached_property
    def lines(self) -> pa.LargeStringArray:
        """All lines in the batch, each with a trailing line feed."""
        return _from_utf8_buffers(self.data, self.line_offsets)

    @cached_property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first_word[self.first_line])

    @cached_property
    def per_line(self) -> np.ndarray:
        return np.diff(self.first_word)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.per_text)

    @cached_property
    def line_of(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_lines), self.per_line)

    @cached_property
    def text_of_line(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.first_line))

    def spans(
        self, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each word range, relative to its text."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)

        def to_char_offset(byte_offset: np.ndarray) -> np.ndarray:
            return byte_offset - np.searchsorted(continuation_offsets, byte_offset)

        text_start = to_char_offset(self._text_offsets[self.text_of[first_idx]])
        return (
            to_char_offset(self._starts[first_idx]) - text_start,
            to_char_offset(self._ends[last_idx]) - text_start,
        )

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Return a mask of words in any n-gram of ``width`` words that repeats within its text."""
        is_repeated = np.zeros(len(self.ids), bool)
        if len(self.ids) < width:
            return is_repeated
        keys = np.empty((len(self.ids) - width + 1, width + 1), np.int32)
        keys[:, 0] = self.text_of[: len(keys)]
        keys[:, 1:] = sliding_window_view(self.ids, width)
        packed_keys = pa.Array.from_buffers(
            pa.binary(keys[0].nbytes), len(keys), [None, pa.py_buffer(keys)]
        )
        starts = np.flatnonzero(keys[:, 0] == self.text_of[width - 1 :])
        ngram_ids = packed_keys.dictionary_encode().indices.to_numpy()[starts]
        starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        for offset in range(width):
            is_repeated[starts + offset] = True
        return is_repeated

    def repeats_a_line(self) -> np.ndarray:
        """Return a mask of non-blank lines that duplicate an earlier line in the same text."""
        keys = (
            self.text_of_line * self.n_lines
            + self.lines.dictionary_encode().indices.to_numpy()
        )
        is_duplicate = self.per_line > 0
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate
