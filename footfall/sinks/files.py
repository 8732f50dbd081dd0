"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# On object stores a rename is a copy and a delete, but an upload atomically replaces the old object on completion.
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs", "oss", "cosn")


class Location:
    """A file or folder on any file system that the session can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def address(self) -> str:
        """The fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self._files.getContentSummary(self._path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """The sorted names of the entries that start with ``prefix``; none if the folder does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a new file, creating parent folders as needed. Fails if the file exists."""
        _write_and_close(self._files.create(self._path, False), text)

    def create_at_once(self, text: str) -> None:
        """Like ``create``, but atomic: readers never see a partially written file."""
        temp_file = Location(self._spark, f"{self.path}.pending")
        temp_file.create(text)
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def replace_at_once(self, text: str) -> None:
        """Atomically overwrite a small file with ``text``, so that it is never missing, empty or partially written."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        fs_uri = self._files.getUri()
        temp_path = hadoop.Path(self._path.getParent(), f"_pending-{uuid.uuid4().hex}")
        if fs_uri.getScheme() in _OBJECT_STORE_SCHEMES:
            _write_and_close(self._files.create(self._path, True), text)
        elif fs_uri.getScheme() == "file":
            # The default local file system writes a sidecar checksum file, and the two cannot be renamed atomically.
            raw_fs = self._files.getRawFileSystem()
            _write_and_close(raw_fs.create(temp_path, False), text)
            if not raw_fs.pathToFile(temp_path).renameTo(raw_fs.pathToFile(self._path)):
                raise OSError(f"could not replace {self.path}")
        else:
            _write_and_close(self._files.create(temp_path, False), text)
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs_uri, self._files.getConf()).rename(
                temp_path, self._path, options
            )


def _write_and_close(stream: JavaObject, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class TemporaryFolder(Location):
    """A new, uniquely named folder under ``parent``. It is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
