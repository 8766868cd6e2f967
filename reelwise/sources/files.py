"""Hadoop FileSystem wrappers for file operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on storage shared by all cluster nodes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._system.getContentSummary(self._path).getFileCount()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically so that readers never see a partial write. Fail if it already exists."""
        temp_path = self._spark._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), f".{uuid.uuid4().hex}.pending"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path} was published by another writer")

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._spark._jvm.org.apache.hadoop.fs.Path(
            self._path, f"{prefix}-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()


class ManagedFolder(StoragePath):
    """A new, uniquely named subdirectory. No other writer uses it, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
