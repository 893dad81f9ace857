"""A minimal Hadoop FileSystem wrapper for stored tables, usable on any file system Spark supports."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path.

    No method overwrites files, and only temporary directories created by this class are deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}".rstrip("/")

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for non-Spark readers."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entries matching a glob pattern, which may include subdirectories."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last entry matching a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if it exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if it exists."""
        stream = self._files.create(self._hadoop_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, target_path: str) -> None:
        """Move an entry, or the directory itself if ``name`` is empty. Fails if the target exists."""
        target = self._hadoop_path(target_path)
        if self._files.exists(target):
            raise FileExistsError(target_path)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(self / name), target):
            raise OSError(f"could not move {self / name} to {target_path}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique staging directory name, and delete anything left there on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._hadoop_path(self / name), True)

    def until_exit(self) -> str:
        """Create a temporary directory that is deleted on application exit, and return its name."""
        name = f"tillbook-{uuid.uuid4().hex}"
        path = self._hadoop_path(self / name)
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return name

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._hadoop_path(self / pattern)) or []
