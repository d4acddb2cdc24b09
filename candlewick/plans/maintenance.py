"""Incremental update jobs for stored tables. Each is safe to rerun with the same input."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators import versions
from candlewick.operators.lookup import Lookup
from candlewick.operators.returns import return_history, with_daily_return
from candlewick.schema import BAR_KEY, HISTORY_INPUTS
from candlewick.sources import files
from candlewick.sources.scratch import materialize, scratch_scope
from candlewick.sources.stored_table import MAX_FOLDERS, StoredTable

log = logging.getLogger(__name__)


def _split_affected_rows(
    table: StoredTable,
    stored: DataFrame,
    incoming: DataFrame,
    key: Column,
    skewed: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those with a key in ``incoming`` and the rest, ready to write back.

    A few late-arriving rows can touch every partition, so unaffected rows are copied without a
    shuffle. They are repartitioned only if the key set is too large to broadcast, or to compact
    partitions that have many files.
    """
    input_files = stored.inputFiles()
    if not input_files:
        return stored, stored
    keys = table.in_stored_partitions(incoming).select(
        key.alias("_key"), F.lit(True).alias("_changed")
    )
    changed_keys = Lookup(materialize(keys.distinct()), "_key")
    flagged = changed_keys.onto(stored.withColumn("_key", key), skewed).drop("_key")
    unaffected = flagged.filter(F.col("_changed").isNull()).drop("_changed")
    partition_dirs = {path.rpartition("/")[0] for path in input_files}
    skip_repartition = changed_keys.fits_broadcast and len(
        input_files
    ) < MAX_FOLDERS * len(partition_dirs)
    return flagged.filter("_changed").drop("_changed"), (
        unaffected if skip_repartition else table.gathered(unaffected)
    )


@scratch_scope()
def merge_versions(table: StoredTable, changes: DataFrame) -> None:
    """Merge bar versions into a table that keeps the latest one per ticker and date."""

    def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        # Hash collisions are safe: a bar with no incoming version is unchanged by deduplication.
        affected, unaffected = _split_affected_rows(
            table, stored, incoming, F.xxhash64(*BAR_KEY), skewed=False
        )
        return table.gathered(
            versions.latest_versions(affected.unionByName(incoming))
        ).unionByName(unaffected)

    table.merge(changes, merge_latest, gather=False)


def upsert_bars(table: StoredTable, raw_bars: DataFrame) -> None:
    """Upsert a batch of raw bars, which may be new, duplicate, revised or late-arriving."""
    merge_versions(table, versions.versions_from_bars(raw_bars))


@scratch_scope()
def apply_corrections(table: StoredTable, raw_corrections: DataFrame) -> dict[str, int]:
    """Merge a correction feed and return the number of bars inserted, replaced and deleted.

    The counts are also appended, with a timestamp, to ``correction_counts`` under the table path.
    """
    changes = materialize(
        versions.latest_versions(versions.versions_from_corrections(raw_corrections))
    )
    counts_df = materialize(
        versions.count_changes(table.read_partitions_of(changes), changes)
    )
    merge_versions(table, changes)
    audit_df = counts_df.withColumn("applied_at", F.current_timestamp())
    files.append_parquet(audit_df, f"{table.path}/correction_counts")
    counts = counts_df.first().asDict()
    log.info("applied corrections: %s", counts)
    return counts


@scratch_scope()
def refresh_history(table: StoredTable, new_prices: DataFrame) -> None:
    """Merge newly loaded typed bars into a return history that is stored ``by_ticker``.

    A new bar can change the running aggregates on any row of its own ticker, but no others.
    Affected tickers are recomputed from the stored history rows, and the rest are left unchanged.
    """

    def build_history(bars: DataFrame) -> DataFrame:
        shuffle_key = table.shuffle_key(bars.select("ticker"))
        history = return_history(with_daily_return(bars), shuffle_key)
        return table.gathered(history) if shuffle_key is None else history

    def recompute_affected(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        affected, unaffected = _split_affected_rows(
            table, stored, incoming, F.col("ticker")
        )
        retained = affected.join(incoming.select("bar_id"), "bar_id", "left_anti")
        bars = materialize(retained.select(*HISTORY_INPUTS).unionByName(incoming))
        return unaffected.unionByName(build_history(bars))

    if table.exists():
        table.merge(
            materialize(new_prices.select(*HISTORY_INPUTS)),
            recompute_affected,
            gather=False,
        )
    else:
        table.replace(build_history(new_prices), gather=False)
