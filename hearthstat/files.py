"""File operations for jobs, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on any file system available through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> set[str]:
        """Return the names of the directory's immediate children."""
        return {
            status.getPath().getName() for status in self._files.listStatus(self._path)
        }

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete this path recursively. Use only on a directory the caller created in this run."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Delete this path on application exit. Use only on a directory the caller just created."""
        self._files.deleteOnExit(self._path)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file, creating parent directories as needed."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
