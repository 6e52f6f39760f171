"""Small-file access through the Hadoop FileSystem API, which works on any file system configured for Spark."""

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Superseded exports and published results are archived in a sibling folder with this suffix.
REPLACED_SUFFIX = ".replaced"


class Folder:
    """A location on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self._files.exists(self._path):
            self._files.mkdirs(self._path)

    def is_single_file(self) -> bool:
        """Return whether the location is a file rather than a folder."""
        return self._files.isFile(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists in the folder."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at the location."""
        return self._files.exists(self._path)

    def beside(self, suffix: str) -> "Folder":
        """Return the sibling folder named by appending ``suffix`` to this folder's name."""
        return Folder(
            self.spark, self._files.makeQualified(self._path).suffix(suffix).toString()
        )

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. Raises ``OSError`` if ``target`` exists or the rename fails."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.location} to {target.location}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(
                f"another writer has already added {self._entry(name).toString()}"
            )

    @cached_property
    def _path(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.location)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _entry(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")


class ManagedFolder(Folder):
    """A new, uniquely named folder under ``parent``. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)
