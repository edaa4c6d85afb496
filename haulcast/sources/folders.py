"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. Use only for folders the caller has just created."""
        fs, path = self._locate()
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder or file immediately. Use only for paths the caller created in this run."""
        fs, path = self._locate()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def read_bytes(self, name: str) -> bytes:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically."""
        fs, path = (self / name)._locate()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"Another run has already written {self.path}/{name}")
