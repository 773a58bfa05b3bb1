"""A Parquet table with one current row per key, maintained by micro-batch upserts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirflow.frames import create_local_dataframe
from weirflow.storage import RunFolderRegistry, StoragePath

Merge = Callable[[DataFrame], DataFrame]

REWRITE_BELOW_BYTES = 64 * 1024 * 1024
_MAX_PENDING_BATCHES = 64
_MAX_PENDING_RATIO = 0.5
_SEED_BATCH = -1


class _TableVersion(NamedTuple):
    batch_no: int
    kind: str

    @classmethod
    def parse(cls, folder: str) -> _TableVersion:
        version_no, kind = folder.split("-")
        return cls(int(version_no) + _SEED_BATCH, kind)

    @property
    def folder(self) -> str:
        return f"{self.batch_no - _SEED_BATCH:010d}-{self.kind}"


class KeyedTable:
    """A table that supports upserts without requiring a table format with MERGE.

    `merge` reduces rows with the same key to one row and must be associative: the result cannot
    depend on how the rows were batched. Small tables use copy-on-write, merging each batch into a
    new snapshot. Large tables use merge-on-read: each batch writes only its changes, and reads
    merge them until they are compacted into a snapshot. This keeps the cost of a batch
    proportional to its size. Replaying a batch is a no-op.

    A run deletes only the outdated folders that it wrote itself. To avoid leaving an orphaned
    snapshot on every restart, a snapshot from an earlier run is always treated as large.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Merge | None = None,
        rewrite_below_bytes: int | None = None,
    ) -> None:
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._rewrite_below_bytes = (
            REWRITE_BELOW_BYTES if rewrite_below_bytes is None else rewrite_below_bytes
        )
        self._own_folders = RunFolderRegistry(self._root)

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows before the first batch, unless the table is already initialized."""
        self.upsert(df, _SEED_BATCH)

    def upsert(self, changes_df: DataFrame, batch_no: int) -> None:
        """Merge a batch's rows into the table."""
        live_versions = self._live_versions()
        if live_versions and not self._worth_a_snapshot(live_versions):
            self._write(self._merge(changes_df), _TableVersion(batch_no, "changes"))
        else:
            combined_df = (
                changes_df.unionByName(self._scan(live_versions))
                if live_versions
                else changes_df
            )
            self.replace(self._merge(combined_df), batch_no)

    def replace(self, df: DataFrame, batch_no: int) -> None:
        """Overwrite the table with a batch's rows."""
        self._write(df, _TableVersion(batch_no, "snapshot"))
        for folder in self.outdated_folders():
            self._own_folders.remove(folder)

    def outdated_folders(self) -> list[str]:
        """Return the names of version folders that are no longer read and are safe to delete.

        The state before the latest batch is retained for batch replay and in-flight readers.
        """
        versions = self._versions()
        retained = self._live_versions(before=versions[-1].batch_no) if versions else []
        return [
            version.folder for version in versions if retained and version < retained[0]
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state prior to batch `before`."""
        live_versions = self._live_versions(before)
        if not live_versions:
            return create_local_dataframe(self._spark, [], self._schema)
        df = self._scan(live_versions)
        return (
            df
            if len(live_versions) == 1
            else self._merge(df).select(*self._schema.names)
        )

    def _write(self, df: DataFrame, version: _TableVersion) -> None:
        if all(
            committed.batch_no < version.batch_no for committed in self._live_versions()
        ):
            self._own_folders.create(version.folder, df.to(self._schema).write.parquet)

    def _versions(self) -> list[_TableVersion]:
        return sorted(map(_TableVersion.parse, self._root.names()))

    def _live_versions(self, before: int | None = None) -> list[_TableVersion]:
        """Return the latest snapshot and all subsequent change versions."""
        live_versions: list[_TableVersion] = []
        for version in self._versions():
            if before is None or version.batch_no < before:
                live_versions = (
                    [version]
                    if version.kind == "snapshot"
                    else [*live_versions, version]
                )
        return live_versions

    def _worth_a_snapshot(self, live_versions: list[_TableVersion]) -> bool:
        snapshot_size, *pending_sizes = (
            (self._root / version.folder).size() for version in live_versions
        )
        return (
            (
                snapshot_size < self._rewrite_below_bytes
                and live_versions[0].folder in self._own_folders
            )
            or len(pending_sizes) >= _MAX_PENDING_BATCHES
            or sum(pending_sizes) >= snapshot_size * _MAX_PENDING_RATIO
        )

    def _scan(self, versions: list[_TableVersion]) -> DataFrame:
        paths = (f"{self._root}/{version.folder}" for version in versions)
        return self._spark.read.schema(self._schema).parquet(*paths)
