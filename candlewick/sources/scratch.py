"""Scratch space in the cluster's shared checkpoint directory."""

import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.files import PARQUET_OPTIONS
from candlewick.sources.filesystem import TemporaryFolder

# Sets the scratch directory for local sessions that have no checkpoint directory.
LOCAL_SCRATCH_ENV_VAR = "CANDLEWICK_LOCAL_SCRATCH"

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local mode falls back to the env var, then the warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this block or decorated function.

    Use this for jobs that write all their results elsewhere before the scope exits.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the ``scratch_scope`` or application exits."""
    temp_dir = TemporaryFolder(spark, _shared_folder(spark), f"candlewick-{label}")
    if cleanup := _cleanup.get():
        cleanup.callback(temp_dir.remove)
    return temp_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once by writing it to a scratch Parquet table and reading it back.

    The table survives executor loss and gives readers column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
