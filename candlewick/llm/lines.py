"""Language-independent statistics for every line that contains at least one word."""

import string
from dataclasses import dataclass

import numpy as np

from candlewick.llm.words import TokenizedBatch, ends_sentence, lengths_to_offsets

REPEAT_WINDOW = 5

# The ASCII characters in each counted character class.
_ASCII_CHAR_CLASSES = {
    "spaces": string.whitespace,
    "letters": string.ascii_lowercase,
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#*$%&|<>",
    "exclamations": "!",
    "punctuation": ".,;:?'\"()-",
}
_CHAR_CLASSES = [*_ASCII_CHAR_CLASSES, "others", "continuations"]


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from byte value to character class.

    For non-ASCII characters, the UTF-8 lead byte separates letters from punctuation and pictographs.
    """
    table = np.full(256, _CHAR_CLASSES.index("others"))
    for char_class, characters in _ASCII_CHAR_CLASSES.items():
        table[list(characters.encode())] = _CHAR_CLASSES.index(char_class)
    table[0x80:0xC0] = _CHAR_CLASSES.index("continuations")
    table[0xC3:0xF0] = _CHAR_CLASSES.index("letters")
    table[[0xC2, 0xE2]] = _CHAR_CLASSES.index("punctuation")
    return table


_CHAR_CLASS_BY_BYTE = _build_char_class_table()


@dataclass(frozen=True)
class LineStats:
    """Per-line statistics. ``counts`` holds a count for each character class, plus:

    - ``chars`` and ``words``: the number of code points in the line's words, and the word count;
    - ``stutters``: the number of words identical to the previous word;
    - ``repeats``: the number of words in a 5-gram that occurs more than once in the text;
    - ``duplicate`` and ``closed``: whether the line repeats an earlier one, and ends a sentence.
    """

    counts: dict[str, np.ndarray]
    numbers: np.ndarray
    text_of: np.ndarray
    n_texts: int

    def share(self, numerator: str, denominator: str = "chars") -> np.ndarray:
        return self.counts[numerator] / self.counts[denominator]

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-line ``values`` for each text, or count its lines if ``values`` is None."""
        return np.bincount(self.text_of, values, self.n_texts)

    def weighted_mean(self, values: np.ndarray) -> np.ndarray:
        """Return each text's mean of ``values`` weighted by line length, or 0 if it has no lines."""
        chars = self.counts["chars"]
        return self.total(values * chars) / np.maximum(self.total(chars), 1)


def compute_line_stats(batch: TokenizedBatch) -> LineStats:
    def count_per_line(word_mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_mask)[batch.first_word])

    bin_indices = np.repeat(
        np.arange(batch.n_lines) * len(_CHAR_CLASSES), np.diff(batch.line_offsets)
    )
    bin_indices += _CHAR_CLASS_BY_BYTE.take(batch.data)
    class_counts = np.bincount(
        bin_indices, minlength=batch.n_lines * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))
    counts = dict(zip(_CHAR_CLASSES, class_counts.T))
    counts["chars"] = (
        np.diff(batch.line_offsets) - counts["spaces"] - counts["continuations"]
    )
    counts["words"] = batch.per_line
    same_line = np.diff(batch.line_of, prepend=-1) == 0
    counts["stutters"] = count_per_line(
        same_line & (np.diff(batch.ids, prepend=-1) == 0)
    )
    counts["repeats"] = count_per_line(batch.in_repeated_windows(REPEAT_WINDOW))
    counts["duplicate"] = batch.repeats_a_line()

    line_indices = np.flatnonzero(batch.per_line)
    counts = {name: values[line_indices] for name, values in counts.items()}
    last_words = batch.vocabulary.take(
        batch.ids[batch.first_word[line_indices + 1] - 1]
    )
    counts["closed"] = ends_sentence(last_words)
    return LineStats(
        counts, line_indices, batch.text_of_line[line_indices], batch.n_texts
    )
