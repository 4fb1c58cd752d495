"""Shared storage utilities: atomic publishing, and scratch tables that truncate lineage.

Data is never overwritten. Output is written to a hidden staging directory and renamed once complete,
so readers never see partial results. Like a streaming checkpoint, this requires a file system with
atomic rename.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.session import shuffle_cleanup

# Unlike the default codec, zstd also compresses unique IDs.
COMPACT_CODEC = "zstd"
_VERSION_NAME = re.compile(r"v\d{8}")
_SCRATCH_NAME = f"starcast-{uuid.uuid4().hex}"
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, StoragePath] = WeakKeyDictionary()
_TEMPORARY_TABLES: ContextVar[list[StoragePath]] = ContextVar("temporary_tables")


@dataclass(frozen=True)
class StoragePath:
    """A path on any Hadoop-compatible file system accessible to the session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding hidden and staging entries."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self._hadoop_path())
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self, but: str) -> Iterator[str]:
        """Recursively yield the relative paths of non-hidden files, skipping entries with the suffix ``but``."""
        for name in self.names():
            if name.endswith(but):
                continue
            if (
                self._file_system()
                .getFileStatus((self / name)._hadoop_path())
                .isDirectory()
            ):
                yield from (f"{name}/{path}" for path in (self / name).files(but))
            else:
                yield name

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the fully qualified matches."""
        return [
            entry.getPath().toString()
            for entry in self._file_system().globStatus(self._qualified_path()) or ()
        ]

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._qualified_path().toString()

    def write_table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new Parquet table and return a DataFrame that reads from it."""
        with shuffle_cleanup(df.sparkSession):
            df.write.parquet(self.path)
        return self.read_table(df.schema)

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write_json(self, value: Any) -> None:
        """Write a small JSON document, such as a config or a report, to a new file."""
        stream = self._file_system().create(self._hadoop_path(), False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        stream = self._file_system().open(self._hadoop_path())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @contextmanager
    def staged(self) -> Iterator[StoragePath]:
        """Yield a hidden staging path and rename it to this path if the block succeeds.

        Fails if the target exists at commit time. The staging path is deleted on failure.
        """
        parent = StoragePath(self.spark, self._qualified_path().getParent().toString())
        staging_path = parent / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
            staging_path._rename_to(self)
        except BaseException:
            staging_path._remove()
            raise

    def versions(self) -> list[str]:
        """Return the names of the committed versions in this directory, oldest first."""
        return [name for name in self.names() if _VERSION_NAME.fullmatch(name)]

    def next_version(self) -> str:
        return f"v{max((int(name[1:]) for name in self.versions()), default=0) + 1:08d}"

    def new_version(self) -> AbstractContextManager[StoragePath]:
        """Stage the next version. Earlier versions stay readable throughout."""
        return (self / self.next_version()).staged()

    def latest(self) -> StoragePath:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return self / versions[-1]

    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _qualified_path(self):
        return self._file_system().makeQualified(self._hadoop_path())

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _rename_to(self, target: StoragePath) -> None:
        # FileContext fails if the target exists, whereas FileSystem would move the source into it.
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        source = self._qualified_path()
        file_context = hadoop.FileContext.getFileContext(
            source.toUri(), self.spark._jsc.hadoopConfiguration()
        )
        rename_options = self.spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 0
        )
        file_context.rename(source, target._qualified_path(), rename_options)

    def _remove(self) -> None:
        self._file_system().delete(self._hadoop_path(), True)


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="starcast-"))
    return StoragePath(spark, checkpoint_dir or sc.getCheckpointDir())


def new_scratch_path(spark: SparkSession) -> StoragePath:
    """Return a unique path in this process's scratch directory on shared storage."""
    return get_shared_folder(spark) / _SCRATCH_NAME / uuid.uuid4().hex


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[StoragePath]:
    """Yield a new scratch path and delete it on exit."""
    scratch_path = new_scratch_path(spark)
    try:
        yield scratch_path
    finally:
        scratch_path._remove()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables, invalidating any DataFrames that read them."""
    (get_shared_folder(spark) / _SCRATCH_NAME)._remove()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back in ``read_session``, which defaults to its own session.

    Unlike a cache, the table survives executor loss, truncates lineage and has a known size.
    """
    return materialize_parts([df], read_session)


def materialize_parts(
    dfs: Iterable[DataFrame], read_session: SparkSession | None = None
) -> DataFrame:
    """Materialize the union of one or more DataFrames sequentially, cleaning up shuffle files after each write."""
    scratch_path = None
    for df in dfs:
        scratch_path = scratch_path or new_scratch_path(df.sparkSession)
        with shuffle_cleanup(df.sparkSession):
            df.write.parquet(
                scratch_path.path, mode="append", compression=COMPACT_CODEC
            )
    materialized_df = StoragePath(
        read_session or scratch_path.spark, scratch_path.path
    ).read_table(df.schema)
    _SCRATCH_TABLES[materialized_df] = scratch_path
    _TEMPORARY_TABLES.get([]).append(scratch_path)
    return materialized_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the scratch tables this thread materializes within the block and delete them on exit."""
    scratch_paths: list[StoragePath] = []
    token = _TEMPORARY_TABLES.set(scratch_paths)
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
        for scratch_path in scratch_paths:
            scratch_path._remove()


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing ``dfs``, which must not be read afterwards.

    DataFrames that were not returned by ``materialize`` are ignored.
    """
    for df in dfs:
        if df in _SCRATCH_TABLES:
            _SCRATCH_TABLES.pop(df)._remove()


def replace_materialized(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Materialize ``new_df``, then release ``old_df``, so iterative jobs retain only one copy."""
    materialized_df = materialize(new_df)
    release(old_df)
    return materialized_df


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> StoragePath:
    """Return ``out_dir`` if set, otherwise a scratch path for callers that only need the returned result."""
    return StoragePath(spark, str(out_dir)) if out_dir else new_scratch_path(spark)
