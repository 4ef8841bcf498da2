"""Starting, stopping and resuming streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from veilhouse.sources import files
from veilhouse.sources.scratch import scratch_scope

# State is unbounded without a watermark, so keep it on disk and checkpoint only per-batch changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. Resumes when started from an existing checkpoint.

    ``output()`` reads what the job has produced so far.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: Callable[[], DataFrame]

    def start(
        self, checkpoint: str, trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self._start(
            self.writer.trigger(processingTime=trigger_interval), checkpoint
        )

    def catch_up(self, checkpoint: str) -> None:
        """Process all available input, blocking until the query terminates."""
        self._start(
            self.writer.trigger(availableNow=True), checkpoint
        ).awaitTermination()

    def _start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        # A query copies the session config at startup, so these defaults can be unset afterwards.
        with _start_lock:
            missing_keys = [
                key
                for key in _ROCKSDB_STATE_CONF
                if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in missing_keys:
                    self.spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
                return writer.option("checkpointLocation", checkpoint).start()
            finally:
                for key in missing_keys:
                    self.spark.conf.unset(key)


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    read_output: Callable[[], DataFrame],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that calls ``batch_handler`` with each micro-batch and its idempotency token.

    After a crash, the last micro-batch is replayed with the same token. Tokens are unique across
    batches and streaming queries.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return StreamJob(stream_df.sparkSession, writer, read_output)


def parse_batch_id(token: str) -> int:
    """Extract the zero-based batch ID from a `for_each_batch` idempotency token."""
    return int(token.rpartition("-")[2])


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read Parquet files under ``input_dir`` recursively as a streaming DataFrame."""
    files.make_folder(spark, input_dir)
    reader = files.build_stream_reader(spark, files_per_batch).schema(schema)
    return reader.parquet(input_dir, recursiveFileLookup=True)
