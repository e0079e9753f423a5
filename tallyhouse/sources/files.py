"""File operations using the Hadoop FileSystem API, so paths can be local, on HDFS or in an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    path: str
    is_folder: bool
    size: int


class FileSystemClient:
    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._codecs = getattr(
            spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        self._configuration = spark._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def entries(self, directory: str) -> list[FileEntry]:
        """List a directory's immediate children, sorted by name. Return an empty list if it does not exist."""
        fs, hadoop_path = self._open(directory)
        if not fs.exists(hadoop_path):
            return []
        statuses = (
            (status.getPath().getName(), status)
            for status in fs.listStatus(hadoop_path)
        )
        return sorted(
            FileEntry(
                name,
                f"{directory.rstrip('/')}/{name}",
                status.isDirectory(),
                status.getLen(),
            )
            for name, status in statuses
        )

    def count(self, directory: str) -> int:
        """Return the number of :meth:`entries` without fetching each one from the JVM."""
        fs, hadoop_path = self._open(directory)
        return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of a directory's contents recursively."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def is_compressed(self, path: str) -> bool:
        return self._codecs(self._configuration).getCodec(self._path(path)) is not None

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary directory and delete it on exit. Nothing else is ever deleted."""
        temp_dir = f"{parent}/tallyhouse-{uuid4().hex}"
        fs, hadoop_path = self._open(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a small new file. An existing file is never overwritten."""
        fs, hadoop_path = self._open(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        """Read the entire contents of a small file."""
        return self.head(path, self.size(path))

    def head(self, path: str, length: int) -> bytes:
        """Read up to ``length`` bytes from the start of a file, decompressing it if its extension matches a codec."""
        fs, hadoop_path = self._open(path)
        codec = self._codecs(self._configuration).getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    length
                )
            )
        finally:
            stream.close()

    def move(self, path: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        fs, source_path = self._open(path)
        target_path = self._path(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {path} to {target}")
