"""Score document quality with a line-level conditional random field (CRF).

Each line is classified as good or bad from its own surface features and those of the adjacent
lines. A document's score is the expected fraction of its text that is in good lines.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.crf import UNLABELLED, LinearChainCrf, ChainLayout, fit_crf
from candlewick.llm.documents import annotate, iter_text_chunks
from candlewick.llm.lines import LineStats, compute_line_stats
from candlewick.llm.training import MEGABYTE, sample_labelled_texts
from candlewick.llm.words import TokenizedBatch, lengths_to_offsets

_FEATURE_CHAR_CLASSES = (
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "punctuation",
    "others",
)

# Scale down neighbouring lines' features so that regularization favours a line's own features.
_NEIGHBOUR_SCALE = 0.25

_DOCUMENTS_PER_CHAIN = 4


def _build_features(lines: LineStats, chain_of: np.ndarray) -> np.ndarray:
    counts = lines.counts
    line_features = np.column_stack(
        [
            *(np.sqrt(lines.share(char_class)) for char_class in _FEATURE_CHAR_CLASSES),
            lines.share("stutters", "words"),
            lines.share("repeats", "words"),
            np.tanh(np.log(counts["words"]) / 5),
            np.tanh(lines.share("chars", "words") / 10),
            counts["duplicate"],
            counts["closed"],
        ]
    )
    neighbour_weights = _NEIGHBOUR_SCALE * (np.diff(chain_of) == 0)[:, None]
    prev_features = np.zeros_like(line_features)
    next_features = np.zeros_like(line_features)
    prev_features[1:], next_features[:-1] = (
        line_features[:-1] * neighbour_weights,
        line_features[1:] * neighbour_weights,
    )
    return np.column_stack(
        [np.ones(len(line_features)), line_features, prev_features, next_features]
    )


def _derive_line_labels(lines: LineStats, doc_labels: np.ndarray) -> np.ndarray:
    """Propagate each document's label to its longer lines.

    Short lines, such as titles, may not match the document's label and are left unlabelled.
    """
    line_lengths = lines.counts["chars"]
    mean_length = lines.total(line_lengths) / np.maximum(lines.total(), 1)
    return np.where(
        2 * line_lengths >= mean_length[lines.text_of],
        doc_labels[lines.text_of],
        UNLABELLED,
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 3_000,
    max_bytes: int = 8 * MEGABYTE,
    penalty: float = 0.1,
) -> LinearChainCrf:
    """Fit a line-level model on ``labels(doc_id, <label_col>)``, where 1 marks a good document.

    Training uses at most ``max_documents`` labelled documents and ``max_bytes`` in total. Several
    documents are concatenated per chain so that the model sees transitions between good and bad
    lines. With no labels, the model gives a score of 0.5 to every text with at least one word.
    """
    texts, doc_labels = sample_labelled_texts(
        docs, labels, label_col, max_documents, max_bytes
    )
    chunk_stats = [
        compute_line_stats(TokenizedBatch(chunk)) for chunk in iter_text_chunks(texts)
    ]
    chunk_offsets = lengths_to_offsets([lines.n_texts for lines in chunk_stats])
    chain_ids = [lines.text_of // _DOCUMENTS_PER_CHAIN for lines in chunk_stats]
    return fit_crf(
        np.concatenate(list(map(_build_features, chunk_stats, chain_ids))),
        np.concatenate(list(map(np.bincount, chain_ids))),
        np.concatenate(
            [
                _derive_line_labels(lines, doc_labels[offset:])
                for lines, offset in zip(chunk_stats, chunk_offsets)
            ]
        ),
        penalty,
    )


def score_quality(docs: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Add ``score`` and ``line_scores``, the probability that each non-blank line is good.

    ``score`` is the length-weighted mean of the line scores. Null or blank text has no lines and
    scores 0. Each row, including duplicates, is scored independently on its full text. Existing
    columns with the same names are overwritten. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> dict:
        lines = compute_line_stats(TokenizedBatch(texts))
        line_scores = model.marginals(
            _build_features(lines, lines.text_of), ChainLayout(lines.total())
        )
        return {
            "score": np.minimum(lines.weighted_mean(line_scores), 1.0),
            "line_scores": pa.ListArray.from_arrays(
                lengths_to_offsets(lines.total()), line_scores
            ),
        }

    return annotate(docs, score_batch, "score double, line_scores array<double>")
