"""Versioned Parquet tables with atomic commits.

A table is a list of Parquet folders, called parts. A commit writes new folders and then publishes a
new list with a single rename, so readers see either the old or the new version even if a job fails.
Nothing is rewritten or deleted in place. A table supports only one writer at a time.
"""

import json
import posixpath
from collections.abc import Collection, Mapping
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.tables import create_small_dataframe

# Use small pages: a filter on a part's sort column reads whole pages, 20,000 rows each by default.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class CommitLog:
    """Sequentially numbered JSON commit records in a folder, each published by a rename."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)
        file_names = self._files.names(folder)
        self._version = int(file_names[-1].removesuffix(".json")) if file_names else 0

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the log is empty."""
        while self._files.exists(self._path(self._version + 1)):
            self._version += 1
        return self._version

    def read(self, version: int | None = None) -> dict:
        """Read the commit record of a version, by default the latest. Version 0 is empty."""
        version = self.version if version is None else version
        return json.loads(self._files.read_text(self._path(version))) if version else {}

    def add(self, record: dict, after: int) -> None:
        """Commit the record as version ``after + 1``. Fails if that version already exists."""
        temp_path = f"{self._folder}/.{uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(record))
        self._files.rename(temp_path, self._path(after + 1))


class VersionedTable:
    """A table of labelled parts. Rewriting a label replaces its part, so retries are idempotent.

    Each commit can atomically set metadata, such as a high-water mark, through ``notes``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._log = CommitLog(spark, f"{folder}/commits")

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table has never been written."""
        return self._log.version

    @property
    def notes(self) -> dict:
        return self._log.read().get("notes", {})

    def parts(self, version: int | None = None) -> dict[str, str]:
        """Map each label to its path relative to the table, at the given or latest version."""
        return self._log.read(version).get("parts", {})

    def changed_since(self, version: int) -> list[str]:
        """Return the labels that were added, replaced or dropped after the given version."""
        changed_parts = self.parts(version).items() ^ self.parts().items()
        return sorted({label for label, _ in changed_parts})

    def unused_folders(self) -> list[str]:
        """List folders that were replaced or never committed. Call only while no writer is active.

        They are not deleted here, because a running query may still read an earlier version.
        """
        fs = HadoopFileSystem(self.spark, self.folder)
        active_paths = set(self.parts().values())
        active_parents = {posixpath.dirname(part) for part in active_paths}
        all_paths = {f"data/{name}" for name in fs.names(f"{self.folder}/data")}
        for part in all_paths & active_parents:
            all_paths |= {
                f"{part}/{name}" for name in fs.names(f"{self.folder}/{part}")
            }
        return [
            f"{self.folder}/{part}"
            for part in sorted(all_paths - active_paths - active_parents)
        ]

    def read(
        self, labels: Collection[str] | None = None, without: str | None = None
    ) -> DataFrame:
        """Read the latest version, optionally limited to ``labels`` or excluding label ``without``."""
        record = self._log.read()
        if not record:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        schema = StructType.fromJson(record["schema"])
        paths = [
            f"{self.folder}/{part}"
            for label, part in record["parts"].items()
            if label != without and (labels is None or label in labels)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def replace(
        self,
        dropped_labels: Collection[str],
        new_parts: Mapping[str, DataFrame],
        **notes,
    ) -> None:
        """Drop and add parts in a single commit. The new parts must all have the same columns."""
        base_version = self.version
        new_paths = {label: f"data/{uuid4().hex}" for label in new_parts}
        for label, df in new_parts.items():
            df.write.options(**_SMALL_PAGE_OPTIONS).parquet(
                f"{self.folder}/{new_paths[label]}"
            )
        *_, last_df = new_parts.values()
        self._commit(base_version, dropped_labels, new_paths, last_df.schema, notes)

    def put(self, label: str, df: DataFrame, **notes) -> DataFrame:
        """Write the DataFrame as a part, replacing any with the same label, and read it back."""
        self.replace([], {label: df}, **notes)
        return self.read([label])

    def put_partitions(
        self, label_column: Column, df: DataFrame, replacing: Collection[str], **notes
    ) -> None:
        """Drop the parts named in ``replacing`` and add one for each value of ``label_column``."""
        base_version = self.version
        relative_path = f"data/{uuid4().hex}"
        folder = f"{self.folder}/{relative_path}"
        df.withColumn("part", label_column).write.partitionBy("part").parquet(folder)
        new_paths = {
            unquote(name.removeprefix("part=")): f"{relative_path}/{name}"
            for name in HadoopFileSystem(self.spark, folder).names(folder)
        }
        self._commit(base_version, replacing, new_paths, df.schema, notes)

    def _commit(
        self,
        base_version: int,
        dropped_labels: Collection[str],
        new_paths: dict,
        schema: StructType,
        notes: dict,
    ) -> None:
        retained = {
            label: part
            for label, part in self.parts(base_version).items()
            if label not in dropped_labels
        }
        notes = self._log.read(base_version).get("notes", {}) | notes
        record = {
            "schema": schema.jsonValue(),
            "parts": retained | new_paths,
            "notes": notes,
        }
        self._log.add(record, after=base_version)
