"""Joins between a large, skewed table and a lookup table of any size."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from candlewick import settings
from candlewick.operators.skew import HotKeys, find_hot_keys
from candlewick.sources.scratch import materialize

# Placeholder shown in reports when the company table has no value for a ticker.
UNKNOWN = "not value"

_ROW_OVERHEAD_BYTES = 32


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)) + 8
    return F.lit(8)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return sum(map(_estimate_field_bytes, schema), F.lit(_ROW_OVERHEAD_BYTES))


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of name. Spark can hash maps and variants only as strings."""
    row = F.struct("*")
    schema_str = df.schema.simpleString()
    return F.hash(
        row.cast("string") if "map<" in schema_str or "variant" in schema_str else row
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per ``key``. Its size is computed once and cached.

    Pass a known upper bound in bytes as ``at_most`` to skip the size scan when that bound is
    within the broadcast threshold.
    """

    table: DataFrame
    key: str
    at_most: float = math.inf

    @cached_property
    def size(self) -> int:
        """The estimated uncompressed size in bytes, or 0 if the table is empty."""
        return (
            self.table.agg(F.sum(estimate_row_bytes(self.table.schema))).first()[0] or 0
        )

    @property
    def fits_broadcast(self) -> bool:
        threshold = settings.BROADCAST_MAX_BYTES.get(self.table.sparkSession)
        return self.at_most <= threshold or self.size <= threshold

    def onto(self, df: DataFrame, skewed: bool | HotKeys = True) -> DataFrame:
        """Left join ``df`` to the lookup table, using null-safe equality on the join key.

        A small table is broadcast. A large one uses a shuffle join, with hot keys salted across
        tasks. To skip hot key detection, set ``skewed`` to the known hot keys, or to False if
        ``df`` cannot have any.
        """
        lookup_df = self.table
        join_conditions = [F.col(self.key).eqNullSafe(F.col("_table_key"))]
        if self.fits_broadcast:
            lookup_df = F.broadcast(lookup_df)
        elif hot_keys := (find_hot_keys(df, self.key) if skewed is True else skewed):
            salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
            lookup_df = (
                hot_keys.with_pieces(lookup_df)
                .withColumn("_table_salt", salts)
                .drop("_pieces")
            )
            salt = F.pmod(_row_hash(df), F.col("_pieces"))
            df = hot_keys.with_pieces(df).withColumn("_salt", salt).drop("_pieces")
            join_conditions.append(F.col("_salt") == F.col("_table_salt"))
        joined_df = df.join(
            lookup_df.withColumnRenamed(self.key, "_table_key"), join_conditions, "left"
        )
        return joined_df.drop("_table_key", "_salt", "_table_salt")


def with_company_field(
    df: DataFrame,
    companies: DataFrame,
    field: str,
    output_col: str,
    default: str = UNKNOWN,
    skewed: bool = True,
) -> DataFrame:
    """Add the company's ``field`` as ``output_col``, joining on an exact ticker match.

    ``companies`` must be unique on ``ticker``. Null tickers, unmatched tickers and null fields
    fall back to ``default``.
    """
    lookup_df = companies.filter(F.col("ticker").isNotNull()).select(
        "ticker", F.col(field).alias(output_col)
    )
    joined_df = Lookup(lookup_df, "ticker").onto(df, skewed)
    return joined_df.withColumn(output_col, F.coalesce(output_col, F.lit(default)))


def with_company_description(
    df: DataFrame, companies: DataFrame, default: str = UNKNOWN, skewed: bool = True
) -> DataFrame:
    """Add ``company_description`` from ``companies(ticker, description)``."""
    return with_company_field(
        df, companies, "description", "company_description", default, skewed
    )


def with_company_description_small(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Like ``with_company_description``, for small inputs such as a top N or one row per date.

    The input's tickers are broadcast to filter ``companies``, so the full table is never shuffled.
    """
    small_df = materialize(df)
    matched_companies = companies.join(
        F.broadcast(small_df.select("ticker")), "ticker", "left_semi"
    )
    joined_df = small_df.join(
        matched_companies.select("ticker", "description"), "ticker", "left"
    )
    description = F.coalesce("description", F.lit(UNKNOWN)).alias("company_description")
    return joined_df.select(*df.columns, description)
