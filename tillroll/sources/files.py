"""Basic file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries; empty if it does not exist."""
        if not self.exists(folder):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class UniqueFolder(HadoopFileSystem):
    """A uniquely named folder under ``parent``. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, parent)
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._folder = self._path(self.path)
        self._system.mkdirs(self._folder)

    def remove(self) -> None:
        self._system.delete(self._folder, True)


class TemporaryFolder(UniqueFolder):
    """A uniquely named folder under ``parent``, deleted on application exit or by ``remove``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "step-")
        self._system.deleteOnExit(self._folder)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._folder)
