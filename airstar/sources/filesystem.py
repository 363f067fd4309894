"""File and directory operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system containing ``path``. An instance can only delete directories it staged."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isFile()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield names matching a glob in descending order. All but the first are lazily bulk-fetched from the JVM."""
        matches = self._fs.globStatus(self._path(pattern))
        if not matches:
            return
        yield matches[-1].getPath().getName()
        if len(matches) > 1:
            paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
                matches
            )
            joined_paths = (
                getattr(self._jvm, "scala.Predef")
                .genericWrapArray(paths)
                .mkString("\0")
            )
            yield from (
                path.rpartition("/")[2]
                for path in reversed(joined_paths.split("\0")[:-1])
            )

    def read_note(self, path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        return self.read_bytes(path).decode() if self.exists(path) else None

    def write_note(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def read_bytes(self, path: str) -> bytes:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file. Fails if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def draft(self, parent: str) -> str:
        """Return a new staging path under ``parent``, hidden from readers, to be published or discarded later."""
        path = f"{parent}/_pending/{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a directory originally staged by this instance."""
        if path not in self._own:
            raise PermissionError(f"{path} was not made by this run.")
        self._own.remove(path)
        self._fs.delete(self._path(path), True)

    def publish(self, staging_path: str, destination: str) -> None:
        """Atomically rename a fully written directory to ``destination``. Fails if the destination exists."""
        source = self._path(staging_path)
        target = self._path(destination)
        self._fs.mkdirs(target.getParent())
        renamed = not self._fs.exists(target) and self._fs.rename(source, target)
        # If a concurrent writer creates the target first, Hadoop moves the source inside it and reports success.
        if not renamed or self._fs.exists(self._path(target, source.getName())):
            raise FileExistsError(
                f"Could not publish {destination}; is another job writing there?"
            )
        if staging_path in self._own:
            self._own ^= {staging_path, destination}
