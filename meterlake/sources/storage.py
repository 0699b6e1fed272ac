"""Folder operations on any file system configured in Spark: local disk, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([folder.rstrip("/"), *names])


class Folder:
    """A Hadoop FileSystem wrapper for operations on small metadata files that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, *names: str):
        return self._hadoop_path(child(self.path, *names))

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of the folder."""
        return self._files.makeQualified(self._entry()).toString()

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        if not self._files.mkdirs(self._entry()):
            raise OSError(f"cannot create {self.path}")

    def create_scratch(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        if not self._files.mkdirs(self._entry(name)):
            raise OSError(f"cannot create a folder in {self.path}")
        self._files.deleteOnExit(self._entry(name))
        return child(self.path, name)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def holds_only(self, pattern: str) -> bool:
        """Return True if the path is not a file and all its entries, if any, match the glob pattern."""
        return not self._files.isFile(self._entry()) and self.count("*") == self.count(
            pattern
        )

    def count(self, pattern: str) -> int:
        """Count the entries whose names match a glob pattern."""
        return len(self._files.globStatus(self._entry(pattern)) or ())

    def paths(self) -> list[str]:
        """List the paths of all entries in the folder."""
        entries = self._files.globStatus(self._entry("*")) or ()
        return [child(self.path, entry.getPath().getName()) for entry in entries]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. An existing file is never overwritten."""
        temp_path = self._entry(f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(child(self.path, name))
