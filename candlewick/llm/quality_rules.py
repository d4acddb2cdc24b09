"""Filter for documents that are mostly content rather than boilerplate. Requires no labelled data.

Heuristic rules label the unambiguous lines in a sample, and a conditional random field is trained
on those labels. Viterbi decoding then labels every line of every document, resolving ambiguous
lines from context: a heading above prose is content, but the same words in a menu are not.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.crf import UNLABELLED, LinearChainCrf, ChainLayout, fit_crf
from candlewick.llm.documents import annotate, iter_text_chunks
from candlewick.llm.labelled_pages import LABELLED_PAGES
from candlewick.llm.lines import LineStats, compute_line_stats
from candlewick.llm.training import MEGABYTE, sample_texts
from candlewick.llm.words import TokenizedBatch, matches, lengths_to_offsets

# Common phrases in site-wide boilerplate notices.
_NOTICE_PATTERN = (
    r"(?i)all rights reserved|privacy policy|terms of (use|service)|uses? cookies|cookie policy"
    r"|enable javascript|skip to (main )?content|subscribe to our|lorem ipsum"
)

# Oversampling factor for the hand-labelled pages, since the corpus sample has far more lines.
_LABELLED_PAGE_WEIGHT = 20

_OUTPUT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>
"""


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def _find_rule_violations(batch: TokenizedBatch, lines: LineStats) -> np.ndarray:
    """Return a boolean matrix of violations with one row per line and one column per rule.

    The rules flag excess symbols, mostly uppercase text, repeated words, mostly non-alphabetic
    text and boilerplate notices.
    """
    has_enough_words = lines.counts["words"] >= 4
    is_notice = matches(batch.lines, _NOTICE_PATTERN)[lines.numbers] & (
        lines.counts["words"] <= 30
    )
    return np.column_stack(
        [
            lines.share("symbols", "words") > 0.25,
            has_enough_words & (lines.counts["capitals"] > 2 * lines.counts["letters"]),
            has_enough_words & (lines.share("stutters", "words") > 0.4),
            lines.share("letters") + lines.share("capitals") < 0.4,
            is_notice,
        ]
    )


def _build_features(lines: LineStats, violations: np.ndarray) -> np.ndarray:
    counts = lines.counts
    return np.column_stack(
        [
            np.ones(len(violations)),
            violations,
            violations.any(axis=1),
            counts["closed"],
            counts["duplicate"],
            np.tanh(np.log(counts["words"]) / 3),
            *(
                lines.share(char_class)
                for char_class in ("letters", "capitals", "digits", "others")
            ),
        ]
    )


def _derive_rule_labels(lines: LineStats, violations: np.ndarray) -> np.ndarray:
    """Label rule violations as boilerplate and complete, non-duplicate sentences as content.

    All other lines are left unlabelled.
    """
    counts = lines.counts
    is_new_sentence = counts["closed"] & ~counts["duplicate"] & (counts["words"] >= 5)
    return np.select([violations.any(axis=1), is_new_sentence], [0, 1], UNLABELLED)


def _build_training_examples(
    texts: pa.Array, labels: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the line features, chain lengths and line labels for a batch of texts."""
    batch = TokenizedBatch(texts)
    lines = compute_line_stats(batch)
    violations = _find_rule_violations(batch, lines)
    labels = _derive_rule_labels(lines, violations) if labels is None else labels
    return _build_features(lines, violations), lines.total(), labels


def fit_line_model(
    docs: DataFrame, max_documents: int = 1_000, max_bytes: int = 4 * MEGABYTE
) -> LinearChainCrf:
    """Fit the line classifier on the hand-labelled pages and a rule-labelled sample of ``docs``.

    The sample is limited to ``max_documents`` documents and ``max_bytes`` in total.
    """
    pages = ["\n".join(line for _, line in page) for page in LABELLED_PAGES]
    manual_labels = np.array([label for page in LABELLED_PAGES for label, _ in page])
    examples = [
        _build_training_examples(pa.array(pages, pa.large_string()), manual_labels)
    ] * _LABELLED_PAGE_WEIGHT
    examples += map(
        _build_training_examples,
        iter_text_chunks(sample_texts(docs, max_documents, max_bytes)),
    )
    features, lengths, labels = map(np.concatenate, zip(*examples))
    return fit_crf(features, lengths, labels, penalty=1.0)


def apply_quality_rules(
    docs: DataFrame,
    model: LinearChainCrf,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics, line labels and a ``kept`` flag to each document.

    - ``n_words``, ``word_chars`` and ``n_symbols`` (``#*$%&|<>``) are counts over the full text.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words in 5-grams that occur more than once.
    - ``base_failed`` is true if there are too few words or too many repeated words.
    - ``line_is_content`` labels each non-blank line; ``content_share`` is its length-weighted mean.
    - ``kept`` is true if ``content_share`` meets the threshold and ``base_failed`` is false.

    Null or blank text has zero counts and is not kept. Each row, including duplicates, is evaluated
    independently on its full text. Existing columns with the same names are overwritten. Empty
    input returns no rows.
    """

    def evaluate_batch(texts: pa.Array) -> dict:
        batch = TokenizedBatch(texts)
        lines = compute_line_stats(batch)
        is_content = model.decode(
            _build_features(lines, _find_rule_violations(batch, lines)),
            ChainLayout(lines.total()),
        )
        content_share = lines.weighted_mean(is_content)
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = (
            lines.total(lines.counts[name]).astype(np.int64)
            for name in ("words", "chars", "symbols", "duplicate", "repeats")
        )
        too_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        base_failed = (n_words < thresholds.min_words) | too_repetitive
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= thresholds.min_content_share),
            "content_share": content_share,
            "line_is_content": pa.ListArray.from_arrays(
                lengths_to_offsets(lines.total()), is_content
            ),
        }

    return annotate(docs, evaluate_batch, _OUTPUT_SCHEMA)


def drop_low_quality(
    docs: DataFrame,
    model: LinearChainCrf,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass the quality rules, with their original columns."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return apply_quality_rules(packed, model, thresholds).filter("kept").select("row.*")
