"""A partitioned Parquet table with atomic commits."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick import settings
from candlewick.sources import filesystem
from candlewick.sources.files import PARQUET_OPTIONS

_PARTITION_COLUMN = "part"

# An append compacts a partition into one directory if it would otherwise exceed this many.
MAX_FOLDERS = 4

# A small commit can touch many directories. By default Spark would coalesce the write into one
# task because the data is small, and then launch one listing task per directory.
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Partitioning(NamedTuple):
    """A table's partition spec. ``rule`` is an integer SQL expression with bounded cardinality.

    ``gather`` adds a shuffle so each partition is written as a few files instead of one per task.
    """

    rule: str
    gather: bool = False


UNPARTITIONED = Partitioning("0")


def by_date(days: int = 1) -> Partitioning:
    """Partition into ``days``-day intervals since the epoch. Longer ones suit small markets."""
    return Partitioning(f"coalesce(floor(unix_date(date) / {days}), 0)", gather=True)


def by_ticker(num_buckets: int = 1024) -> Partitioning:
    """Hash-partition by ticker, so that updating one ticker rewrites only one bucket."""
    return Partitioning(f"pmod(hash(ticker), {num_buckets})", gather=True)


def _assign_partitions(
    df: DataFrame, partitioning: Partitioning, gather: bool = True
) -> DataFrame:
    keyed_df = df.withColumn(_PARTITION_COLUMN, F.expr(partitioning.rule))
    # Unlike a repartition, rebalancing splits a partition that is too large for one task.
    return (
        keyed_df.hint("rebalance", _PARTITION_COLUMN)
        if gather and partitioning.gather
        else keyed_df
    )


class StoredTable:
    """A versioned table of Parquet directories under ``data/``, with one manifest per version.

    A commit writes new directories for the affected partitions, then publishes the next manifest
    under ``versions/``. Existing files are never modified or deleted, so a failure at any point
    leaves the previous version readable, and a DataFrame keeps reading its original snapshot.

    Concurrent writers are not supported. ``partition_by`` applies when the table is created or
    replaced; other writes use the stored partition spec.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Partitioning = UNPARTITIONED
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def exists(self) -> bool:
        return self._current()["number"] > 0

    def read(self) -> DataFrame:
        manifest = self._current()
        if not manifest["number"]:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._scan(manifest, manifest["partitions"])

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows of ``df`` belong to."""
        manifest = self._current()
        return self._scan_or_nothing(manifest, self._partitions_of(df, manifest), df)

    def in_stored_partitions(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose partition already exists in the table."""
        manifest = self._current()
        rule = Partitioning(*manifest["partition_by"]).rule
        partition_ids = ", ".join(manifest["partitions"])
        return df.filter(f"({rule}) IN ({partition_ids or 'NULL'})")

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` as a write would, in preparation for a write with ``gather=False``."""
        return _assign_partitions(
            df, Partitioning(*self._current()["partition_by"])
        ).drop(_PARTITION_COLUMN)

    def shuffle_key(self, df: DataFrame) -> Column | None:
        """Return the partition expression, or None if shuffling ``df`` on it limits parallelism."""
        manifest = self._current()
        has_enough_partitions = len(
            self._partitions_of(df, manifest)
        ) >= settings.shuffle_partitions(self.spark)
        return (
            F.expr(Partitioning(*manifest["partition_by"]).rule)
            if has_enough_partitions
            else None
        )

    def replace(self, df: DataFrame, gather: bool = True) -> None:
        manifest = self._current()
        self._commit(
            {**manifest, "partition_by": self.partition_by, "partitions": {}},
            df,
            gather,
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Existing rows are rewritten only when a target partition is compacted."""
        manifest = self._current()
        partitions = manifest["partitions"]
        to_compact = {
            key for key, dirs in partitions.items() if len(dirs) >= MAX_FOLDERS
        }
        if to_compact and (
            to_compact := to_compact & self._partitions_of(df, manifest)
        ):
            df = self._scan(manifest, sorted(to_compact)).unionByName(
                df, allowMissingColumns=True
            )
        retained = {
            key: dirs for key, dirs in partitions.items() if key not in to_compact
        }
        self._commit({**manifest, "partitions": retained}, df)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``.

        Disable ``gather`` if the result already has each partition's rows in a few tasks.
        """
        manifest = self._current()
        affected = (
            self._partitions_of(updates, manifest) if manifest["number"] else set()
        )
        retained = {
            key: dirs
            for key, dirs in manifest["partitions"].items()
            if key not in affected
        }
        existing = self._scan_or_nothing(manifest, affected, updates)
        self._commit(
            {**manifest, "partitions": retained}, merge_fn(existing, updates), gather
        )

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``updates``, replacing existing rows that match on ``keys`` (null-safe)."""

        def apply_upsert(target: DataFrame, source: DataFrame) -> DataFrame:
            source_keys = source.select(
                *(F.col(key).alias(f"_new_{key}") for key in keys)
            )
            join_condition = [
                F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in keys
            ]
            return target.join(source_keys, join_condition, "left_anti").unionByName(
                source
            )

        self.merge(updates, apply_upsert)

    def superseded_folders(self) -> list[str]:
        """List directories unreferenced by the current version, for a retention job to delete."""
        referenced = {
            name for names in self._current()["partitions"].values() for name in names
        }
        write_ids = filesystem.list_names(self.spark, f"{self.path}/data")
        all_dirs = (
            name
            for write_id in write_ids
            for name in self._folders_of(write_id).values()
        )
        return [f"{self.path}/{name}" for name in all_dirs if name not in referenced]

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _current(self) -> dict:
        """Load the latest manifest. Versions are consecutive from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if latest_version := bisect_left(range(1, upper_bound), True, key=is_missing):
            return json.loads(
                filesystem.read_text(self.spark, self._version_path(latest_version))
            )
        return {"number": 0, "partition_by": self.partition_by, "partitions": {}}

    def _partitions_of(self, df: DataFrame, manifest: dict) -> set[str]:
        rows = (
            df.selectExpr(Partitioning(*manifest["partition_by"]).rule)
            .distinct()
            .collect()
        )
        return {str(row[0]) for row in rows}

    def _scan(self, manifest: dict, partitions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        dirs = [
            name for key in partitions for name in manifest["partitions"].get(key, [])
        ]
        parallelism = self.spark.sparkContext.defaultParallelism
        with settings.overridden(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
            return self.spark.read.schema(schema).parquet(
                *(f"{self.path}/{d}" for d in dirs)
            )

    def _scan_or_nothing(
        self, manifest: dict, partitions: set[str], template_df: DataFrame
    ) -> DataFrame:
        return (
            self._scan(manifest, sorted(partitions))
            if manifest["number"]
            else template_df.limit(0)
        )

    def _folders_of(self, write_id: str) -> dict[str, str]:
        names = filesystem.list_names(self.spark, f"{self.path}/data/{write_id}")
        prefix = f"{_PARTITION_COLUMN}="
        return {
            n.removeprefix(prefix): f"data/{write_id}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def _commit(self, base_manifest: dict, df: DataFrame, gather: bool = True) -> None:
        write_id = uuid.uuid4().hex
        partitioning = Partitioning(*base_manifest["partition_by"])
        writer = _assign_partitions(df, partitioning, gather).write.options(
            **PARQUET_OPTIONS
        )
        with settings.overridden(df.sparkSession, {_MIN_PARTITION_SIZE_KEY: "1k"}):
            writer.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.path}/data/{write_id}"
            )
        partitions = dict(base_manifest["partitions"])
        for key, name in self._folders_of(write_id).items():
            partitions[key] = [*partitions.get(key, []), name]
        manifest = {
            "number": base_manifest["number"] + 1,
            "partition_by": base_manifest["partition_by"],
            "schema": df.schema.jsonValue(),
            "partitions": partitions,
        }
        manifest_path = self._version_path(manifest["number"])
        filesystem.publish_text(self.spark, manifest_path, json.dumps(manifest))
