"""A database of named tables in Spark's catalog."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import get_parquet_codec
from tillroll.sources.files import HadoopFileSystem, UniqueFolder
from tillroll.sources.versioned import CommitLog


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain name: {name!r}")
    return name


class Warehouse:
    """The database ``name``, whose tables are Parquet folders under ``location``.

    A table is overwritten by writing a new folder, recording it in the table's commit log and then
    pointing the catalog to it. A failed write therefore loses no data, and running queries finish
    on the old folder. Opening a warehouse syncs the catalog with the commit logs, re-registering
    any missing tables.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._files = HadoopFileSystem(spark, location)
        self._written: list[UniqueFolder] = []
        self.spark = spark
        self.name = _validate_identifier(name)
        self.location = self._files.qualified(location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :path",
            {"path": self.location},
        )
        for table in self._files.names(location):
            if self._log(table).version:
                self._register(table)

    def qualified(self, table: str) -> str:
        return f"{self.name}.{_validate_identifier(table)}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def description(self, table: str) -> str | None:
        return self.spark.catalog.getTable(self.qualified(table)).description

    def write(self, table: str, rows: DataFrame, description: str = "") -> None:
        """Atomically create the table or overwrite its data and schema."""
        self._commit(
            _validate_identifier(table),
            rows,
            "part",
            incoming=None,
            description=description,
        )

    def append(self, table: str, rows: DataFrame, label: str) -> None:
        """Append rows without rewriting the table, and record the label as its ``last_appended``.

        Staged files are moved in after the commit. If interrupted, reopening the warehouse moves the rest.
        """
        self._commit(
            table, rows.to(self.table(table).schema), "incoming", appended=label
        )

    def last_appended(self, table: str) -> str | None:
        return self._log(table).read().get("appended")

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted folders, which can be deleted once no query reads them."""
        return [
            self._folder(table, part)
            for table in self._files.names(self.location)
            for part in self._files.names(self._folder(table, ""))
            if part != self._log(table).read().get("part")
        ]

    def remove_own_unused_folders(self) -> None:
        """Delete the ``unused_folders`` that were written by this instance."""
        unused_paths = set(self.unused_folders())
        for folder in self._written:
            if folder.path in unused_paths:
                folder.remove()

    def _log(self, table: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.location}/{table}/commits")

    def _folder(self, table: str, part: str) -> str:
        return f"{self.location}/{table}/data/{part}"

    def _commit(self, table: str, rows: DataFrame, folder_key: str, **updates) -> None:
        """Write the rows to a new folder and record its name in the commit log under ``folder_key``."""
        commit_log = self._log(table)
        base_version = commit_log.version
        self._written.append(
            folder := UniqueFolder(self.spark, f"{self.location}/{table}/data")
        )
        rows.write.mode("append").parquet(
            folder.path, compression=get_parquet_codec(self.spark)
        )
        commit_log.add(
            commit_log.read(base_version) | updates | {folder_key: folder.name},
            after=base_version,
        )
        self._register(table)

    def _register(self, table: str) -> None:
        """Sync the catalog with the latest commit. Only a schema change briefly drops the table."""
        name = self.qualified(table)
        record = self._log(table).read()
        catalog = self.spark.catalog
        folder = self._folder(table, record["part"])
        description = record["description"]
        if record["incoming"]:
            staging_folder = self._folder(table, record["incoming"])
            for file_name in self._files.names(staging_folder):
                self._files.rename(
                    f"{staging_folder}/{file_name}", f"{folder}/{file_name}"
                )
        schema = self.spark.read.parquet(folder).schema
        if self.has(table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": folder})
            if self.table(table).schema == schema:
                self.spark.sql(
                    f"COMMENT ON TABLE {name} IS :text", {"text": description}
                )
                return
            self.spark.sql(f"DROP TABLE {name}")
        catalog.createTable(name, folder, "parquet", schema, description)

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a view, which stays current when its underlying tables are overwritten."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def load(self, sources: Iterable[tuple[str, str]]) -> dict[str, int]:
        """Overwrite tables from (Parquet folder, table) pairs and return their row counts."""
        row_counts = {}
        for folder, table in sources:
            self.write(
                table, self.spark.read.parquet(folder, pathGlobFilter="*.parquet")
            )
            row_counts[table] = self.table(table).count()
        return row_counts
