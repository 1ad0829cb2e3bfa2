"""Date-partitioned Parquet tables with atomic upserts.

Overwriting a partition in place could lose data if the job failed mid-write. Merges are therefore
copy-on-write: affected partitions are written to a new folder, followed by a small manifest with
the current location of every partition. Other partitions are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelcast.functions.literals import quote
from panelcast.runtime.folders import Folder
from panelcast.sources.dated import rebalance_by, collect_distinct_dates


class MergedTable:
    """A single-writer table. ``combine`` reduces existing and incoming rows to one row per key."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        date_column: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.folder = folder
        self.schema = schema
        self.date_column = date_column
        self.combine = combine
        manifest = folder.last_marker("_manifests") or {"merges": 0, "current": {}}
        self._merges: int = manifest["merges"]
        self._current: dict[str, str] = manifest["current"]

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema)
        if paths := [
            self.folder / f"{self._current[name]}/{name}" for name in sorted(partitions)
        ]:
            reader = reader.option("basePath", self.folder.path)
        return reader.parquet(*paths).selectExpr(*map(quote, self.schema.names))

    def read(self) -> DataFrame:
        return self._read(self._current)

    def upsert(self, updates_df: DataFrame) -> None:
        """Atomically merge ``updates_df``. An interrupted merge leaves the table unchanged."""
        if self._current:
            affected = {
                f"{self.date_column}={day}"
                for day in collect_distinct_dates(updates_df, self.date_column)
            }
            updates_df = self._read(affected & self._current.keys()).unionByName(
                updates_df
            )
        version = self._merges + 1
        merge_dir = f"merge={version}"
        (
            rebalance_by(self.combine(updates_df), self.date_column)
            .write.partitionBy(self.date_column)
            .option("partitionOverwriteMode", "static")
            .parquet(self.folder / merge_dir, mode="overwrite")
        )
        partition_locations = self._current | dict.fromkeys(
            self.folder.names(merge_dir), merge_dir
        )
        manifest = {"merges": version, "current": partition_locations}
        self.folder.write_marker(f"_manifests/{version:012d}.json", manifest)
        self._merges, self._current = version, partition_locations

    def superseded(self) -> list[str]:
        """Return superseded partition paths for cleanup under the caller's retention policy."""
        return [
            self.folder / f"{merge_dir}/{name}"
            for merge_dir in (f"merge={version}" for version in range(1, self._merges))
            for name in self.folder.names(merge_dir)
            if self._current[name] != merge_dir
        ]
