"""Read landing folders as streams and write streams to an output folder with exactly-once semantics."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwise.session import task_count
from reelwise.sources.files import StoragePath
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.store import PendingSnapshot, Snapshot, Store
from reelwise.sources.tables import SCHEMAS

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = threading.Lock()
_REPLAY_FILE_BYTES = 16 * 1024 * 1024


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``<folder>/<name>.parquet``, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def replay_as_stream(
    spark: SparkSession, folder: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay an entire stored table, unchanged, in about ``num_batches`` micro-batches to backfill a streaming job."""
    table = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    num_files = len(table.inputFiles())
    if num_files < num_batches:
        size_bytes = StoragePath(spark, f"{folder}/{name}.parquet").size()
        folder = new_scratch_path(spark, "replay")
        num_files = num_batches * (size_bytes // (num_batches * _REPLAY_FILE_BYTES) + 1)
        table.repartition(num_files).write.parquet(f"{folder}/{name}.parquet")
    return read_stream(spark, folder, name, math.ceil(num_files / num_batches))


class StreamOutput:
    """Manages the streaming queries that write to one output folder, which also stores their checkpoints.

    With a trigger ``interval`` such as "1 minute", the queries run until stopped. Without one, they process all
    available data and terminate. In both cases, restarting them on the same folder resumes from their checkpoints.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.store = Store(spark, folder)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def maintain(
        self,
        changes: DataFrame,
        apply_batch: Callable[[PendingSnapshot, DataFrame], object],
    ) -> None:
        """Apply each micro-batch of new or changed rows to the stored tables.

        The batch ID is committed together with the tables, so a redelivered batch is detected and not applied twice.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= self.store.snapshot().properties.get("last_batch_id", -1):
                # Spark only commits the query's state if the batch is evaluated.
                batch.write.format("noop").mode("append").save()
                return
            with self.store.update() as draft:
                apply_batch(draft, batch)
                draft.properties["last_batch_id"] = batch_id

        self._start(
            "tables",
            changes.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def set_aside(self, name: str, rejected_rows: DataFrame) -> None:
        """Quarantine rejected rows by appending them to the Parquet table ``<folder>/<name>``."""
        self._start(
            name,
            rejected_rows.writeStream.format("parquet").option(
                "path", f"{self.store.folder}/{name}"
            ),
        )

    def wait(self) -> Snapshot:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        active_queries = list(self._queries)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.store.snapshot()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer.option(
            "checkpointLocation", f"{self.store.folder}/_checkpoints/{name}"
        ).trigger(**self._trigger)
        with _STREAM_START_LOCK, _apply_stream_defaults(self.store.spark):
            self._queries.append(writer.start())


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a query starts and copies the session config.

    State grows with the data, so it is stored on disk in RocksDB. Adaptive query execution cannot resize state
    partitions, so the shuffle partition count is sized to the cluster.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(task_count(spark)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
