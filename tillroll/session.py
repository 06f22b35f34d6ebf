"""Spark sessions and the settings that the library depends on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Invoice timestamps are UTC, and only microsecond timestamps get the Parquet statistics that let a
# date filter skip row groups.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Defaults that a session may override.
PREFERRED_SETTINGS = {
    # A shuffled hash join avoids sorting the large side if every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # The executor and its Python workers each retain several times their largest batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2MB",
}
# Settings that reduce planning and codegen overhead and can only be set at session startup.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch generates more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sessions add no JARs of their own, so they can share a class loader and its generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for name, value in (
        _get_unset_settings(spark, PREFERRED_SETTINGS) | REQUIRED_SETTINGS
    ).items():
        spark.conf.set(name, value)
    return spark


def _get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count if set, else the default parallelism."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec if set, else zstd, since old table versions stay on disk."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_settings = _get_unset_settings(spark, settings)
    for name, value in unset_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in unset_settings:
            spark.conf.unset(name)
