"""Shared training utilities: size-limited sampling, the holdout split and the Adam optimiser."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEGABYTE = 1024 * 1024


def is_held_out() -> Column:
    """Return a predicate selecting a third of IDs for evaluation. It is false for null IDs."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1)


def _sampling_order() -> list[Column]:
    return [F.xxhash64("doc_id"), F.col("doc_id")]


def _collect_sample(
    candidates_df: DataFrame, docs: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect candidate IDs and their full texts in sampling order, up to the size limits."""
    sampled_ids_df = (
        candidates_df.orderBy(*_sampling_order()).limit(max_documents).distinct()
    )
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    return (
        docs.select("doc_id", "text")
        .filter(text_bytes <= max_bytes // 16)
        .join(F.broadcast(sampled_ids_df), "doc_id")
        .groupBy(*candidates_df.columns)
        .agg(F.make_valid_utf8(F.min("text")).alias("text"))
        .withColumn("bytes", F.sum(text_bytes).over(Window.orderBy(*_sampling_order())))
        .filter(F.col("bytes") <= max_bytes)
        .toArrow()
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    """Sample up to ``max_documents`` full texts with binary labels, within ``max_bytes`` in total.

    Sampling uses a hash of the ID, so it does not depend on partitioning. Null labels and null
    IDs are ignored. Rows are deduplicated by ID, taking the maximum label and minimum text.
    Texts larger than ``max_bytes // 16`` are skipped so that a few cannot dominate the sample.
    """
    labelled_df = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = _collect_sample(labelled_df, docs, max_documents, max_bytes)
    return sample["text"].combine_chunks(), sample["label"].to_numpy() > 0


def sample_texts(docs: DataFrame, max_documents: int, max_bytes: int) -> pa.Array:
    """Sample texts as in ``sample_labelled_texts``, but from all documents with a non-null ID."""
    sample = _collect_sample(
        docs.select("doc_id").dropna(), docs, max_documents, max_bytes
    )
    return sample["text"].combine_chunks()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self.parameters = parameters
        self.rate = rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = self.rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, grad, (first_moment, second_moment) in zip(
            self.parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-10)
