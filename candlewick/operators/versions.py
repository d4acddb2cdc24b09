"""Bar versioning: the loaded records and corrections for each ticker and date.

Loads and corrections share a schema and a precedence order. The only merge rule is to keep the
latest version, so merges are idempotent and independent of batch order. Deletes are stored as
tombstones so that an older upsert cannot restore a deleted bar.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import periods
from candlewick.operators.filters import drop_null_rows
from candlewick.operators.prices import latest_per_key, parse_prices
from candlewick.schema import BAR_KEY, OHLCV_COLUMNS

_VERSION_COLUMNS = (
    *OHLCV_COLUMNS,
    "bar_id",
    "correction_id",
    "changed_at",
    "is_deleted",
)


def versions_from_bars(raw_bars: DataFrame) -> DataFrame:
    """Convert raw bars to versions, dropping rows with a null ticker or date."""
    return drop_null_rows(parse_prices(raw_bars), BAR_KEY).select(
        *BAR_KEY,
        *OHLCV_COLUMNS,
        "bar_id",
        F.lit(None).cast("long").alias("correction_id"),
        F.col("loaded_at").alias("changed_at"),
        F.lit(False).alias("is_deleted"),
    )


def versions_from_corrections(raw_corrections: DataFrame) -> DataFrame:
    """Convert a correction feed to versions, ignoring unknown change types."""
    is_deleted = F.col("change_type") == "delete"
    valid_corrections = raw_corrections.filter(
        F.col("change_type").isin("upsert", "delete")
    )
    return drop_null_rows(parse_prices(valid_corrections), BAR_KEY).select(
        *BAR_KEY,
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in OHLCV_COLUMNS),
        F.lit(None).cast("long").alias("bar_id"),
        "correction_id",
        F.col("issued_at").alias("changed_at"),
        is_deleted.alias("is_deleted"),
    )


def all_versions(raw_bars: DataFrame, raw_corrections: DataFrame) -> DataFrame:
    return versions_from_bars(raw_bars).unionByName(
        versions_from_corrections(raw_corrections)
    )


def versions_as_of(versions: DataFrame, as_of: Column) -> DataFrame:
    """Return versions known by ``as_of``. Those with no timestamp qualify once their day ends."""
    day_has_ended = F.col("date") < periods.utc_date(as_of)
    return versions.filter(F.coalesce(F.col("changed_at") <= as_of, day_has_ended))


def bars_as_of(
    raw_bars: DataFrame, raw_corrections: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a snapshot of the active bars at ``as_of``, for backtests without look-ahead bias."""
    known_versions = versions_as_of(
        all_versions(raw_bars, raw_corrections), F.lit(as_of)
    )
    return active_bars(latest_versions(known_versions)).select(
        *BAR_KEY, *OHLCV_COLUMNS, "correction_id"
    )


def _precedence() -> Column:
    """Return a sort key that ranks corrections above loads, then by later time and higher ID."""
    return F.struct(
        F.col("correction_id").isNotNull(), "changed_at", "correction_id", "bar_id"
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the highest-precedence version for each ticker and date."""
    return latest_per_key(versions, BAR_KEY, [_precedence()], _VERSION_COLUMNS)


def active_bars(versions: DataFrame) -> DataFrame:
    """Filter out tombstones from the output of ``latest_versions``."""
    return versions.filter(~F.col("is_deleted"))


def count_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Count a merge's inserts, updates and deletes in one row. Inputs must be latest versions."""
    was_active = F.col("was_live").eqNullSafe(True)
    is_active = ~F.col("is_deleted")
    existing = stored.select(
        *BAR_KEY, is_active.alias("was_live"), _precedence().alias("to_beat")
    )
    takes_precedence = F.col("to_beat").isNull() | (_precedence() > F.col("to_beat"))
    return (
        changes.join(existing, list(BAR_KEY), "left")
        .filter(takes_precedence)
        .agg(
            F.count_if(is_active & ~was_active).alias("inserted"),
            F.count_if(is_active & was_active).alias("replaced"),
            F.count_if(~is_active & was_active).alias("deleted"),
        )
    )
