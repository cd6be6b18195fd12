"""Basic file operations on any Hadoop-compatible file system that Spark can write to."""

import json
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, whose scheme lets tasks resolve the correct file system."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri()} to {target.uri()}")

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)

    def remove_early(self) -> None:
        """Delete the path immediately, but only if this run marked it for deletion on exit."""
        if self._file_system.cancelDeleteOnExit(self._path):
            self._file_system.delete(self._path, True)

    def write_json(self, content: dict[str, Any]) -> None:
        self.write_text(json.dumps(content))

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_json(self) -> dict[str, Any] | None:
        """Parse a small JSON file, returning None if it is missing, truncated or otherwise invalid JSON."""
        if not self.exists():
            return None
        stream = self._file_system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()
