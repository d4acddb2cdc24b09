"""Detect skewed keys that have too many rows for a single task."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick import settings
from candlewick.operators.filters import null_safe_isin

# Expected sample size for a key at the hot-key threshold, giving a relative error of about 5%.
_SAMPLES_PER_HOT_KEY = 400


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key column and the number of splits (``_pieces``) for each."""

    key: str
    found: pa.Table | None = None
    piece_rows: int = 1

    def __bool__(self) -> bool:
        return self.found is not None and len(self.found) > 0

    @property
    def values(self) -> list:
        return self.found[self.key].to_pylist()

    def matches(self) -> Column:
        """Return a null-safe predicate matching rows with a hot key. Null can be a hot key."""
        return null_safe_isin(self.key, self.values)

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of splits for each row's key (1 unless the key is hot)."""
        hot_keys = df.sparkSession.createDataFrame(self.found).toDF(
            "_hot_key", "_pieces"
        )
        joined = df.join(
            F.broadcast(hot_keys), F.col(self.key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined.withColumn("_pieces", F.coalesce("_pieces", F.lit(1))).drop(
            "_hot_key"
        )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find keys with more than half the rows of an average shuffle partition.

    There are at most about two hot keys per partition, regardless of table size. Counts are
    estimated from a sample, so callers may use them to distribute work but not to compute results.
    """
    spark = df.sparkSession
    row_count = df.count()
    threshold = max(
        settings.HOT_KEY_MIN_ROWS.get(spark),
        row_count // (2 * settings.shuffle_partitions(spark)),
        1,
    )
    if row_count <= threshold:
        return HotKeys(key)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    rows_per_split = max(1, threshold // 2)
    hot_keys = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((F.count("*") / fraction).alias("_rows"))
        .filter(F.col("_rows") > threshold)
        .select(
            key, F.ceil(F.col("_rows") / rows_per_split).cast("int").alias("_pieces")
        )
    )
    return HotKeys(key, hot_keys.toArrow(), rows_per_split)
