"""File operations for the jobs, on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on shared storage. Names passed to the methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, which is independent of the working directory."""
        return self._file_system.makeQualified(
            self._hadoop_path(self / name)
        ).toString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self / name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        entries = self._file_system.listStatus(self._hadoop_path(self / name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes. The path may also be a single file."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.path)
        ).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self / name)

    def touch(self, name: str) -> None:
        self._file_system.create(self._hadoop_path(self / name)).close()

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Use only for uniquely named temporary paths the caller just created."""
        self._file_system.delete(self._hadoop_path(self / name), True)
