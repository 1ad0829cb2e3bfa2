"""Small-file I/O and directory listings on Spark's configured Hadoop file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's storage; ``folder / name`` is a path inside it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def child(self, name: str) -> Folder:
        return Folder(self.spark, self / name)

    def _locate(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self / name)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, which a catalog won't resolve against its warehouse."""
        fs, path = self._locate("")
        return fs.makeQualified(path).toString()

    def is_file(self) -> bool:
        fs, path = self._locate("")
        return fs.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, path = self._locate("")
        return fs.getContentSummary(path).getLength()

    def signature(self) -> str:
        """Return a fingerprint of the path, size and modification time of every data file."""
        fs, path = self._locate("")
        status = fs.getFileStatus(path)
        if status.isFile():
            return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return str(
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        fs, path = self._locate(pattern)
        return bool(fs.globStatus(path))

    def names(self, name: str = "") -> list[str]:
        """List a subfolder, skipping hidden (``_`` or ``.``) entries; empty if it is missing."""
        fs, path = self._locate(name)
        if not fs.exists(path):
            return []
        entries = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, path = self._locate(name)
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes | None:
        fs, path = self._locate(name)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_marker(self, name: str, content: dict[str, Any]) -> None:
        """Write a JSON commit marker to record that the preceding writes are complete."""
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def read_marker(self, name: str) -> dict[str, Any] | None:
        """Return a marker's content, or None if it is missing or was truncated by a crash."""
        try:
            return json.loads(self.read_bytes(name) or b"")
        except json.JSONDecodeError:
            return None

    def last_marker(self, name: str) -> dict[str, Any] | None:
        """Return the content of the last complete marker in a subfolder, ordered by name."""
        markers = (
            f"{name}/{entry}"
            for entry in self.names(name)[::-1]
            if entry.endswith(".json")
        )
        return next(filter(None, map(self.read_marker, markers)), None)

    def create(self, name: str) -> None:
        fs, path = self._locate(name)
        fs.mkdirs(path)

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only for data that the caller wrote in this run."""
        fs, path = self._locate(name)
        fs.delete(path, True)

    def create_temporary(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion when Spark exits."""
        fs, path = self._locate("")
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
