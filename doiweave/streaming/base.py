"""Shared base class and helpers for the streaming jobs.

No job sets a watermark. Citations can arrive months late and must still be counted, so state is retained indefinitely.
It is stored on disk, in RocksDB or in the job's own tables, and never on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doiweave.scratch import temporary_tables
from doiweave.session import get_fixed_partition_count, overriding
from doiweave.sinks.batch_store import BATCH_NO, BatchStore, StoredTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start or resume an update-mode query that calls ``process_batch`` with each micro-batch and its number."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session configuration when it starts, so a temporary override is enough.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            get_fixed_partition_count(stream.sparkSession)
        )
    }
    with overriding(stream.sparkSession, _STATE_SETTINGS | shuffle_conf):
        return writer.option("checkpointLocation", checkpoint_dir).start()


class StreamJob(ABC):
    """Base class for a streaming job with its own working directory, ``work_dir``.

    Each micro-batch is committed to a :class:`BatchStore` in that directory, which makes replays idempotent.
    """

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self.spark = spark
        self.work_dir = work_dir
        self._store: BatchStore | None = None

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every``. If unset, process available input and stop."""
        self._store = None
        return start_foreach_batch_query(
            self._prepare(stream), self._commit_once, f"{self.work_dir}/progress", every
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the :meth:`result`."""
        self.start(stream).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last committed batch."""

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. For an aggregation, each batch contains only the updated rows."""
        return stream

    @abstractmethod
    def _write_batch(self, store: BatchStore, batch_no: int, batch: DataFrame) -> None:
        """Write a micro-batch's changes to the store."""

    def _commit_once(self, batch: DataFrame, batch_no: int) -> None:
        store = self._store = self._store or BatchStore(
            batch.sparkSession, self.work_dir
        )
        if store.is_committed(batch_no):
            # The tables are ahead of the checkpoint. The batch must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_tables(self.spark):
            self._write_batch(store, batch_no, batch)
        store.commit(batch_no)

    def _read(self, table: StoredTable) -> DataFrame:
        return BatchStore(self.spark, self.work_dir).read(table).drop(BATCH_NO)
