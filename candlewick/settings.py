"""Size thresholds at which operators switch strategy, configurable through the Spark conf."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Smaller groups are never split: sorting them in a single task is faster than splitting them.
HOT_KEY_MIN_ROWS = IntSetting("spark.candlewick.hotKey.minRows", 100_000)

# Larger lookup tables use a salted shuffle join instead of a broadcast join.
BROADCAST_MAX_BYTES = IntSetting(
    "spark.candlewick.broadcast.maxBytes", 64 * 1024 * 1024
)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
