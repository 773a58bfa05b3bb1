"""Shared storage utilities: run folders, intermediate tables and atomic writes."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from weirflow.frames import compute_rows_digest
from weirflow.session import default_settings

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
_CONCURRENT_WRITERS_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": 32}


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss."""
    configured = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="weirflow-"))
    return context.getCheckpointDir()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for one run's output."""
    return f"{get_shared_folder(spark)}/weirflow/{purpose}-{uuid.uuid4().hex}"


def resolve_folder_for_inputs(
    spark: SparkSession, folder: str | None, purpose: str, *input_paths: str
) -> str:
    """Return an output folder tied to these exact input files, defaulting to a new run folder.

    A rerun with the same files resumes the previous run. Different files raise `FileExistsError`,
    because the job would otherwise reuse stale output.
    """
    if not folder:
        return new_run_folder(spark, purpose)
    files = spark.read.format("binaryFile").load(
        list(input_paths), recursiveFileLookup=True
    )
    digest = compute_rows_digest(files.drop("content"))
    if StoragePath(spark, f"{folder}/_inputs.json").remember(lambda: digest) != digest:
        raise FileExistsError(
            f"{folder} holds the output for other input files; name a new folder"
        )
    return folder


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_by_value(rows: DataFrame, column: str, path: str) -> None:
    """Write a new Parquet table partitioned by `column`.

    Each task keeps one writer open per value and falls back to sorting only at the writer limit.
    """
    with default_settings(rows.sparkSession, _CONCURRENT_WRITERS_CONFIG):
        rows.write.partitionBy(column).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder to truncate its lineage."""
    return write_and_read(rows, new_run_folder(rows.sparkSession, f"scratch/{purpose}"))


@contextmanager
def scratch_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a variant of `materialize` whose tables are deleted on exit, for recurring work."""
    registry = RunFolderRegistry(
        StoragePath(spark, f"{get_shared_folder(spark)}/weirflow/scratch")
    )
    names = []

    def materialize_scratch(rows: DataFrame, purpose: str) -> DataFrame:
        names.append(f"{purpose}-{uuid.uuid4().hex}")
        folder = registry.create(names[-1], rows.write.parquet)
        return spark.read.schema(rows.schema).parquet(str(folder))

    try:
        yield materialize_scratch
    finally:
        for name in names:
            registry.remove(name)


class StoragePath:
    """A file or folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._path).getLength()

    def create_once(self, write: Callable[[str], None]) -> bool:
        """Call `write` on a hidden staging path, then atomically rename it to this path.

        Readers never see partial output. If this path already exists, skip the write and return
        False, which makes batch replays idempotent.
        """
        if self.exists():
            return False
        parent = self._fs.makeQualified(self._path).getParent().toString()
        staging = StoragePath(self._spark, f"{parent}/_staging-{uuid.uuid4().hex}")
        try:
            write(str(staging))
        except Exception:
            self._fs.delete(staging._path, True)
            raise
        staging.move_to(self)
        return True

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or folder to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> bool:
        """Write a small JSON file if it does not exist. Return True if this call created it."""

        def write(path: str) -> None:
            stream = self._fs.create(StoragePath(self._spark, path)._path, False)
            try:
                stream.write(json.dumps(content).encode())
            finally:
                stream.close()

        return self.create_once(write)

    def remember(self, default_factory: Callable[[], Any]) -> Any:
        """Read this JSON file, initializing it from `default_factory` if it does not exist."""
        if not self.exists():
            self.create_json(default_factory())
        return self.read_json()


class RunFolderRegistry:
    """Tracks the folders this run created under a parent, so that only those can be deleted."""

    def __init__(self, parent: StoragePath) -> None:
        self._parent = parent
        self._made: dict[str, StoragePath] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._made

    def create(self, name: str, write: Callable[[str], None]) -> StoragePath:
        """Write the named folder unless it already exists, and return its path."""
        folder = self._parent / name
        if folder.create_once(write):
            self._made[name] = folder
        return folder

    def remove(self, name: str) -> None:
        """Delete the named folder if this run created it."""
        if folder := self._made.pop(name, None):
            folder._fs.delete(folder._path, True)
