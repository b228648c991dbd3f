"""File system operations that the DataFrame API does not provide."""

from dataclasses import dataclass
from functools import cached_property

from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            s.getPath().getName() for s in self._file_system.listStatus(self._path)
        )

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_transient_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def open_in_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return an Arrow file system for Python tasks and this directory's path within it.

        A path without a scheme resolves against Spark's default file system. The directory must
        be mounted on all executors or be in a store that Arrow supports.
        """
        uri = self._file_system.makeQualified(self._path).toUri()
        if uri.getScheme() == "file":
            return fs.LocalFileSystem(), uri.getPath()
        return fs.FileSystem.from_uri(uri.toString().replace("s3a://", "s3://", 1))
