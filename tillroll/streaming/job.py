"""Shared streaming job infrastructure: file source, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyarrow import RecordBatch, compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import FEED_LINES_SCHEMA
from tillroll.session import (
    default_settings,
    configure_session,
    get_shuffle_parallelism,
)
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.scratch import discarding_steps

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local file system, Hadoop's default rename spawns several processes per checkpoint file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


def drop_local_duplicates(stream_df: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id`` within each Arrow batch, without a shuffle.

    Unlike batch deduplication, Spark's streaming deduplication has no map-side step, so a single
    task would otherwise receive every duplicate of a message that a producer resends in a loop.
    """

    def deduplicate_batches(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        for batch in batches:
            yield batch.take(
                compute.index_in(batch["line_id"].unique(), batch["line_id"])
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a directory into tables under ``folder``.

    On restart, Spark replays an uncommitted micro-batch with the same ID and rows. Jobs write each
    batch under its ID or upsert by key, so retries are idempotent.
    """

    schema = FEED_LINES_SCHEMA
    # Enable for feeds whose producers resend a message in a loop. See ``drop_local_duplicates``.
    is_flooded = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, deduplicate by ``line_id``.

        There is no watermark because duplicates can arrive arbitrarily late and late lines must
        not be dropped. The state holds one ID per line, stored on disk by RocksDB.
        """
        return (
            drop_local_duplicates(stream_df) if self.is_flooded else stream_df
        ).dropDuplicates(["line_id"])

    @abstractmethod
    def store(self, batch_label: str, batch_df: DataFrame) -> None:
        """Write one micro-batch. If ``plan`` is stateful, consume the whole batch exactly once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, input_dir: str, files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.plan(reader.parquet(input_dir, recursiveFileLookup=True))
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_batch)
        )
        settings = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(get_shuffle_parallelism(self.spark))
        }
        if (
            HadoopFileSystem(self.spark, self.folder)
            .qualified(self.folder)
            .startswith("file:")
        ):
            settings |= _LOCAL_DISK_SETTINGS
        with default_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with discarding_steps(self.spark):
            self.store(f"batch-{batch_id}", batch_df)

    def drain(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all available input files, then stop."""
        self.start(input_dir, files_per_batch, availableNow=True).awaitTermination()


def replay(job: StreamJob, df: DataFrame, num_deliveries: int = 3) -> str:
    """Backfill a new job from an existing table and return the input directory used.

    Rows are randomly split into deliveries. The job stops after each delivery and resumes from
    its checkpoint for the next.
    """
    staging_dir = f"{job.folder}/staging"
    input_dir = f"{job.folder}/inbox"
    delivery_id = floor(rand(seed=0) * num_deliveries)
    # With fewer concurrent writers, every task would sort all its rows by delivery and spill.
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(num_deliveries + 1)
    }
    with default_settings(df.sparkSession, writer_settings):
        df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            staging_dir
        )
    fs = HadoopFileSystem(job.spark, job.folder)
    if not fs.names(staging_dir):
        df.write.parquet(f"{staging_dir}/empty")
    fs.make_folder(input_dir)
    for name in fs.names(staging_dir):
        fs.rename(f"{staging_dir}/{name}", f"{input_dir}/{name}")
        job.drain(input_dir)
    return input_dir
