"""Reading tables against a declared schema, and writing plain Parquet folders."""

import posixpath
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.session import configure_session, get_parquet_codec
from tillroll.sources.files import HadoopFileSystem

# Formats without an embedded schema, and the reader options needed to parse standard files.
_TEXT_FORMATS = {
    "csv": {"header": "true", "escape": '"', "enforceSchema": "false"},
    "json": {},
}
_TIME_TYPES = ("date", "timestamp", "timestamp_ntz")


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns of its declared schema."""


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def _cast_to_declared_field(
    source_field: StructField, declared_field: StructField
) -> Column:
    """Cast and rename a column to match its declared field. Values cast to string stay parseable."""
    column = col(source_field.name)
    source_type = source_field.dataType.typeName()
    if declared_field.dataType == StringType() and source_type in _TIME_TYPES:
        column = date_format(column, "yyyy-MM-dd HH:mm:ss")
    elif declared_field.dataType == StringType() and source_type in ("float", "double"):
        # Spark uses scientific notation from 1e7 upward, which is not valid in a customer ID.
        as_decimal = when(F.abs(column) >= 1e7, column.try_cast("decimal(38, 10)"))
        column = coalesce(as_decimal.cast("string"), column.cast("string"))
    return column.cast(declared_field.dataType).alias(declared_field.name)


@dataclass(frozen=True)
class Source:
    """A data source: files, a connector table, or a catalog table if the format is 'table'.

    ``options`` are passed to Spark's reader, so any connector on the classpath can be used.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, schema: StructType, keep_times: bool = False
    ) -> DataFrame:
        """Read the declared columns with their declared types. ``InvoiceNo`` matches ``invoice_no``.

        Spark reads a missing column as nulls, which cleaning would silently replace with
        placeholders, so the source columns are validated first. With ``keep_times``, date and
        timestamp columns are read as timestamps, so that filters on them can be pushed down.
        """
        options = {**_TEXT_FORMATS.get(self.format, {}), **self.options}
        reader = configure_session(spark).read.options(**options)
        if self.format == "table":
            df = reader.table(self.location)
        else:
            df = reader.format(self.format).load(self.location)
        declared_fields = dict(zip(self._own_names(df.columns, schema), schema))
        for name, declared in declared_fields.items():
            if keep_times and df.schema[name].dataType.typeName() in _TIME_TYPES:
                declared_fields[name] = StructField(declared.name, TimestampType())
        read_schema = StructType(
            [self._scanned(f, declared_fields.get(f.name)) for f in df.schema]
        )
        if read_schema != df.schema:
            df = reader.schema(read_schema).load(self.location)
        return df.select(
            *[
                _cast_to_declared_field(df.schema[name], f)
                for name, f in declared_fields.items()
            ]
        )

    def _own_names(self, columns: Sequence[str], schema: StructType) -> list[str]:
        """Resolve each declared column to its name in the source."""
        name_lookup = {_normalize_column_name(name): name for name in columns}
        if missing := [
            name
            for name in schema.names
            if _normalize_column_name(name) not in name_lookup
        ]:
            raise MissingColumnsError(
                f"{self.location} lacks the columns {', '.join(missing)}"
            )
        return [
            name if name in columns else name_lookup[_normalize_column_name(name)]
            for name in schema.names
        ]

    def _scanned(
        self, source_field: StructField, declared_field: StructField | None
    ) -> StructField:
        """Use the declared type in the scan where possible, as a cast would block predicate pushdown."""
        if declared_field is None:
            return source_field
        is_ntz = (source_field.dataType, declared_field.dataType) == (
            TimestampNTZType(),
            TimestampType(),
        )
        if self.format in _TEXT_FORMATS or (self.format == "parquet" and is_ntz):
            return StructField(source_field.name, declared_field.dataType)
        return source_field


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in a data folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the declared input tables from a data folder."""
    return Source(get_table_path(data_dir, table_name)).read(
        spark, TABLE_SCHEMAS[table_name]
    )


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder with the DataFrame and read it back.

    The data is staged in a hidden sibling folder, ``.<name>.versions``, and then renamed into
    place, so a failed write loses no data. The previous output stays in that hidden folder until it
    is cleaned up externally. Only Spark output folders are overwritten, so that a mistyped path
    cannot replace unrelated files.
    """
    fs = HadoopFileSystem(df.sparkSession, path)
    if unexpected_files := [
        name for name in fs.names(path) if not name.startswith("part-")
    ]:
        raise FileExistsError(
            f"{path} is not an output folder: it holds {unexpected_files[0]}"
        )
    parent, name = posixpath.split(fs.qualified(path))
    version_path = f"{parent}/.{name}.versions/{uuid4().hex}"
    df.write.parquet(
        f"{version_path}-new", compression=get_parquet_codec(df.sparkSession)
    )
    if fs.exists(path):
        fs.rename(path, f"{version_path}-replaced")
    try:
        fs.rename(f"{version_path}-new", path)
    except Exception:
        if fs.exists(f"{version_path}-replaced"):
            fs.rename(f"{version_path}-replaced", path)
        raise
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that the planner knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(
        records, schema=to_arrow_schema(struct_type)
    )
    return spark.createDataFrame(arrow_table, struct_type)
