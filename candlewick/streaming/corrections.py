"""Streaming job that applies corrections to published bars."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.versions import versions_from_corrections
from candlewick.plans.maintenance import merge_versions
from candlewick.sources.stored_table import StoredTable
from candlewick.streaming.runner import StreamConfig


def follow_corrections(
    raw_corrections: DataFrame, table: StoredTable, progress: StreamConfig
) -> StreamingQuery:
    """Merge each micro-batch into a bar version table, handling duplicate and out-of-order rows.

    The table may start empty or be the one populated by ``upsert_bars``.
    """
    updates = versions_from_corrections(raw_corrections)
    return progress.for_each_batch(
        updates, lambda batch_df: merge_versions(table, batch_df)
    )
