"""Detect toxic documents and sentences using only document-level labels.

Uses multiple-instance learning: each sentence gets a toxicity probability from its words, and a
document is clean only if all its sentences are (noisy-or). Fitting this to document labels
concentrates weight on the few terms that explain them, regardless of document length.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlewick.llm.documents import annotate, iter_text_chunks
from candlewick.llm.training import MEGABYTE, Adam, sample_labelled_texts, sigmoid
from candlewick.llm.words import (
    TokenizedBatch,
    ends_sentence,
    lengths_to_offsets,
    normalise_words,
)

# Terms are whole words plus prefix stems of these lengths, which generalise across inflections.
_STEM_LENGTHS = 3, 4, 5, 7
_WHOLE_WORD_SUFFIX = "$"

# Minimum G statistic (toxic vs. clean documents) for a term to be selected as a feature.
_MIN_ASSOCIATION = 9.0

# Sentence dropout rate per step. Without it, the model learns only one toxic term per document.
_DROPOUT = 0.6

# Maximum log odds of a sentence with no terms, low enough that a million still score as clean.
_MAX_BIAS = -16.0

_OUTPUT_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model in which a sentence's log odds are ``bias`` plus its term weights.

    Terms are lowercase stems, or whole words followed by ``$``. ``leak`` is the log odds that a
    document is toxic for a reason no term explains. Without it, the model would attribute those
    labels to document length.
    """

    terms: pa.Array
    weights: np.ndarray
    bias: float
    leak: float


def _extract_terms(vocabulary: pa.Array) -> pa.Array:
    """Return all whole-word terms, then the stems of each length; null if a word is too short."""
    normalised = normalise_words(vocabulary).cast(pa.string())
    lengths = pc.utf8_length(normalised)
    term_groups = [(1, pc.binary_join_element_wise(normalised, _WHOLE_WORD_SUFFIX, ""))]
    term_groups += [
        (size, pc.utf8_slice_codeunits(normalised, 0, size)) for size in _STEM_LENGTHS
    ]
    return pa.concat_arrays(
        [
            pc.if_else(pc.greater_equal(lengths, size), terms, None)
            for size, terms in term_groups
        ]
    )


class _SentenceBatch:
    """Sentence boundaries for a batch, with a ``(sentence, term)`` pair per known term match."""

    def __init__(self, batch: TokenizedBatch, known_terms: pa.Array):
        is_sentence_end = ends_sentence(batch.vocabulary)[batch.ids]
        is_sentence_end[batch.first_word[1:][batch.per_line > 0] - 1] = True
        self.last = np.flatnonzero(is_sentence_end)
        self.first = self.last + 1 - np.diff(self.last, prepend=-1)
        self.text_of = batch.text_of[self.last]

        term_ids = (
            pc.index_in(_extract_terms(batch.vocabulary), known_terms)
            .fill_null(-1)
            .to_numpy()
        )
        term_ids = term_ids.reshape(1 + len(_STEM_LENGTHS), len(batch.vocabulary))
        hit_positions = np.flatnonzero((term_ids >= 0).any(axis=0)[batch.ids])
        term_ids = term_ids[:, batch.ids[hit_positions]]
        self.hit_terms = term_ids[term_ids >= 0]
        self.hit_sentences = np.searchsorted(
            self.last, hit_positions[np.nonzero(term_ids >= 0)[1]]
        )


def _count_terms(
    batch: TokenizedBatch, target_terms: pa.Array | None = None
) -> pa.Table:
    """Return each term's document frequency in the batch, limited to ``target_terms`` if given."""
    terms = _extract_terms(batch.vocabulary)
    target_terms = terms.drop_null().unique() if target_terms is None else target_terms
    term_ids = pc.index_in(terms, target_terms).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(1 + len(_STEM_LENGTHS), len(batch.vocabulary))[
        :, batch.ids
    ]
    pair_keys = (term_ids.astype(np.int64) * batch.n_texts + batch.text_of)[
        term_ids >= 0
    ]
    counts = np.bincount(
        pc.unique(pair_keys).to_numpy() // batch.n_texts, minlength=len(target_terms)
    )
    return pa.table({"term": target_terms, "texts": counts})


def _select_toxic_terms(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms strongly overrepresented in toxic texts, and their G statistics."""
    n_toxic = int(is_toxic.sum())
    n_clean = int((~is_toxic).sum())
    doc_freqs = pa.concat_tables(
        _count_terms(TokenizedBatch(chunk))
        for chunk in iter_text_chunks(texts.filter(is_toxic))
    )
    doc_freqs = doc_freqs.group_by("term", use_threads=False).aggregate(
        [("texts", "sum")]
    )
    doc_freqs = doc_freqs.filter(pc.field("texts_sum") >= 2).sort_by("term")
    terms = doc_freqs["term"].combine_chunks()
    toxic_counts = doc_freqs["texts_sum"].to_numpy()
    clean_counts = sum(
        _count_terms(TokenizedBatch(chunk), terms)["texts"].to_numpy()
        for chunk in iter_text_chunks(texts.filter(~is_toxic))
    )
    pooled_rate = (toxic_counts + clean_counts) / max(len(is_toxic), 1)
    g_statistics = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (pooled_rate * max(total, 1)))
        for observed, total in ((toxic_counts, n_toxic), (clean_counts, n_clean))
    )
    is_selected = (g_statistics >= _MIN_ASSOCIATION) & (
        toxic_counts * n_clean > 3 * clean_counts * n_toxic
    )
    return terms.filter(is_selected), g_statistics[is_selected]


@dataclass(frozen=True)
class Bags:
    """Training documents as bags of sentences. ``plain`` counts sentences with no known terms."""

    toxic: np.ndarray
    plain: np.ndarray
    bag_of: np.ndarray
    hit_sentences: np.ndarray
    hit_terms: np.ndarray

    def gradients(
        self, weights: np.ndarray, bias: float, leak: float
    ) -> list[np.ndarray]:
        """Return the noisy-or negative log-likelihood gradients for weights, bias and leak."""
        log_odds = bias + np.bincount(
            self.hit_sentences, weights[self.hit_terms], len(self.bag_of)
        )
        hazard = np.bincount(self.bag_of, np.logaddexp(0, log_odds), len(self.toxic))
        hazard = hazard + self.plain * np.logaddexp(0, bias) + np.logaddexp(0, leak)
        bag_grads = np.where(self.toxic, -1 / np.expm1(np.clip(hazard, 1e-12, 50)), 1.0)
        sentence_grads = bag_grads[self.bag_of] * sigmoid(log_odds)
        return [
            np.bincount(
                self.hit_terms, sentence_grads[self.hit_sentences], len(weights)
            ),
            sentence_grads.sum() + (bag_grads * self.plain).sum() * sigmoid(bias),
            bag_grads.sum() * sigmoid(leak),
        ]

    def thinned(self, rng: np.random.Generator) -> "Bags":
        """Return a copy with dropout applied, removing the term hits of random sentences."""
        keep_mask = (rng.random(len(self.bag_of)) >= _DROPOUT)[self.hit_sentences]
        sentences = self.hit_sentences[keep_mask]
        terms = self.hit_terms[keep_mask]
        return replace(self, hit_sentences=sentences, hit_terms=terms)


def _build_bags(texts: pa.Array, is_toxic: np.ndarray, terms: pa.Array) -> Bags:
    parts, n_bags, n_sentences = [], 0, 0
    for chunk in iter_text_chunks(texts):
        sentences = _SentenceBatch(TokenizedBatch(chunk), terms)
        parts.append(
            (
                sentences.text_of + n_bags,
                sentences.hit_sentences + n_sentences,
                sentences.hit_terms,
            )
        )
        n_bags = n_bags + len(chunk)
        n_sentences = n_sentences + len(sentences.last)
    bag_ids, hit_sentences, hit_terms = map(np.concatenate, zip(*parts))
    matched_sentences, hit_sentences = np.unique(hit_sentences, return_inverse=True)
    unmatched_counts = np.bincount(
        np.delete(bag_ids, matched_sentences), minlength=len(is_toxic)
    )
    return Bags(
        is_toxic, unmatched_counts, bag_ids[matched_sentences], hit_sentences, hit_terms
    )


def train_noisy_or(
    texts: pa.Array, is_toxic: np.ndarray, l1_penalty: float = 0.5, steps: int = 400
) -> ToxicityModel:
    """Train on in-memory texts. Weights are non-negative so benign words cannot offset toxic ones.

    ``l1_penalty`` is scaled down for terms with stronger evidence, so the best-supported term
    gets the weight when several could explain the same documents.
    """
    terms, g_statistics = _select_toxic_terms(texts, is_toxic)
    bags = _build_bags(texts, is_toxic, terms)
    weights = np.full(len(terms), 3.0)
    bias = np.array(_MAX_BIAS)
    leak = np.array(-5.0)
    penalties = l1_penalty * _MIN_ASSOCIATION / g_statistics
    optimiser = Adam([weights, bias, leak], rate=0.0)
    rng = np.random.default_rng(0)
    for step in range(steps):
        weight_grads, *other_grads = bags.thinned(rng).gradients(weights, bias, leak)
        optimiser.rate = 0.5 * (1 - step / steps)
        optimiser.step([weight_grads + penalties, *other_grads])
        np.maximum(weights, 0, out=weights)
        np.minimum(bias, _MAX_BIAS, out=bias)

    # Dropout inflates the leak estimate, so refit it without dropout.
    optimiser = Adam([leak], rate=0.1)
    for _ in range(100):
        optimiser.step(bags.gradients(weights, bias, leak)[-1:])
    return ToxicityModel(
        terms.filter(weights > 0), weights[weights > 0], float(bias), float(leak)
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = 8_000,
    max_bytes: int = 24 * MEGABYTE,
) -> ToxicityModel:
    """Train a model from ``labels(doc_id, <label_col>)``, where 1 marks a toxic document.

    Uses at most ``max_documents`` labelled documents, totalling at most ``max_bytes``. Without
    toxic examples the model has no terms and scores everything near 0.
    """
    return train_noisy_or(
        *sample_labelled_texts(docs, labels, label_col, max_documents, max_bytes)
    )


def score_texts(
    model: ToxicityModel, texts: pa.Array, min_sentence_score: float
) -> dict:
    batch = TokenizedBatch(texts)
    sentences = _SentenceBatch(batch, model.terms)
    weight_sums = np.bincount(
        sentences.hit_sentences, model.weights[sentences.hit_terms], len(sentences.last)
    )
    hazards = np.logaddexp(0, model.bias + weight_sums)
    scores = -np.expm1(-hazards)
    leak = np.logaddexp(0, model.leak) * (batch.per_text > 0)
    flagged = np.flatnonzero(scores >= min_sentence_score)
    spans = (
        *batch.spans(sentences.first[flagged], sentences.last[flagged]),
        scores[flagged],
    )
    return {
        "score": 0.0
        - np.expm1(-leak - np.bincount(sentences.text_of, hazards, len(texts))),
        "offending": pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(sentences.text_of[flagged], minlength=len(texts))
            ),
            pa.StructArray.from_arrays(spans, ["start", "end", "score"]),
        ),
    }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that any sentence is toxic, and the ``offending`` sentences.

    ``offending`` lists sentences scoring at least ``min_sentence_score`` as end-exclusive code
    point ranges. Sentences end at terminal punctuation or the end of a line. Null or blank texts
    score 0. Each row, including duplicates, is scored independently and in full. Existing columns
    with the same names are overwritten, and empty input returns no rows.
    """
    return annotate(
        docs,
        lambda texts: score_texts(model, texts, min_sentence_score),
        _OUTPUT_SCHEMA,
    )
