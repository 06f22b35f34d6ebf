"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results (steps) are written there instead of cached, so they survive executor loss and
the optimizer knows their actual size. Each application has its own subfolder, and its intermediate
results are deleted on application exit at the latest.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import default_settings
from tillroll.sources.files import TemporaryFolder

# A materialized result is read from its own files, so executors need not keep its shuffle files.
_MATERIALIZATION_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_job_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "steps_of_job", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{_get_shared_folder(spark).rstrip('/')}/tillroll-{spark.sparkContext.applicationId}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def generate_scratch_database_name() -> str:
    """Generate a unique name for a catalog database."""
    return f"tillroll_{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, truncating its lineage."""
    return _materialize_to_folder(frame, _create_temp_folder(frame.sparkSession))


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the job's output and delete its intermediate results."""
    output_folder = _create_temp_folder(spark)
    with discarding_steps(spark):
        return _materialize_to_folder(job(), output_folder)


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    temp_folder = TemporaryFolder(spark, _get_application_folder(spark))
    if (temp_folders := _job_temp_folders.get()) is not None:
        temp_folders.append(temp_folder)
    return temp_folder


def _materialize_to_folder(frame: DataFrame, temp_folder: TemporaryFolder) -> DataFrame:
    with default_settings(frame.sparkSession, _MATERIALIZATION_SETTINGS):
        frame.write.mode("append").parquet(temp_folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(temp_folder.path)


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results that this thread materialized within the block.

    For jobs that store their output elsewhere. Without it, a stream would fill the shared folder.
    """
    temp_folders: list[TemporaryFolder] = []
    token = _job_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _job_temp_folders.reset(token)
        for temp_folder in temp_folders:
            temp_folder.remove()
