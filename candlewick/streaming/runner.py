"""Helpers for starting streaming queries and replaying batch data through them."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlewick import settings
from candlewick.sources.scratch import scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, the query processes all available data and stops. Restarting with the
    same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
        cache: bool = True,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``.

        ``write_batch`` must be idempotent, since a batch may be replayed after a restart.
        ``cache`` persists the batch for callbacks that read it more than once.
        """

        @scratch_scope()
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            try:
                write_batch(batch_df.persist() if cache else batch_df)
            finally:
                batch_df.unpersist()

        # Keep state off-heap in RocksDB unless the session configures its own state store provider.
        spark = df.sparkSession
        state_store_conf = {
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        }
        with settings.overridden(
            spark, {} if output_mode == "append" else state_store_conf
        ):
            return self.start(
                df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
            )


def replay(
    batches: Iterable[DataFrame],
    deliver: Callable[[DataFrame], None],
    start: Callable[[], StreamingQuery],
) -> None:
    """Pass each batch to ``deliver`` in order, running the query from its checkpoint after each."""
    for batch_df in batches:
        deliver(batch_df)
        start().awaitTermination()
