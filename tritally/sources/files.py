"""Hadoop file system operations not provided by Spark's readers and writers."""

import uuid

from pyspark.sql import SparkSession


class FileSystemPath:
    """A file or directory on the Hadoop file system resolved from its URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def scheme(self) -> str:
        return self._system.getUri().getScheme()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of files and directories matching this path as a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path) or []
        ]

    def create_folder(self) -> str:
        """Create this directory, which must not exist yet, and return its fully qualified path."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(self._path.toString())
        return self._system.makeQualified(self._path).toString()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write text atomically by renaming a temporary file. The target must not exist yet."""
        parent_dir = self._path.getParent().toString()
        temp_file = FileSystemPath(
            self._spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(self._path.toString())


class ManagedPaths:
    """Allocates and tracks new paths, and only deletes paths it owns."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new_folder(self, parent_dir: str, prefix: str) -> str:
        """Allocate a unique path under ``parent_dir`` without creating the directory."""
        path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def new_file(self, path: str, text: str) -> None:
        """Atomically write a small text file and track its path."""
        FileSystemPath(self._spark, path).publish_text(text)
        self._made.add(path)

    def owns(self, path: str) -> bool:
        return path in self._made

    def discard(self, path: str) -> None:
        """Recursively delete ``path`` if this instance owns it; otherwise do nothing."""
        if self.owns(path):
            self._made.remove(path)
            fs_path = FileSystemPath(self._spark, path)
            fs_path._system.delete(fs_path._path, True)
