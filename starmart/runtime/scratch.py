"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starmart.runtime.paths import OwnedFolder, SharedPath, generate_unique_name
from starmart.runtime.session import use_small_partitions, use_write_settings

log = logging.getLogger(__name__)

# Codec for large tables of ids, timestamps and labels, which Snappy compresses poorly.
COMPRESSION = "zstd"


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback for local mode without a checkpoint directory, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="starmart-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> SharedPath:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return SharedPath(spark, root or _get_local_scratch_dir().name) / "starmart"


def resolve_output_folder(
    spark: SparkSession, location: str | None, purpose: str
) -> SharedPath:
    """Return `location` as a path, defaulting to a new unique path in scratch storage."""
    if location is not None:
        return SharedPath(spark, str(location))
    folder = _get_scratch_root(spark) / f"{purpose}-{generate_unique_name()}"
    log.info("no location given for the %s; using %s", purpose, folder.uri)
    return folder


class TemporaryFolder(OwnedFolder):
    """A new scratch directory, deleted by `remove()` or when the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(_get_scratch_root(spark), "temporary-")
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._path)


_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and return a DataFrame that reads them back.

    Unlike a cache, the result survives executor loss. Unlike `checkpoint()`, it gives the planner
    accurate size statistics and supports column pruning. The files are kept until `release` is
    called or the application exits. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark)
    location = (folder / "rows").uri
    try:
        with use_write_settings(spark):
            rows.write.options(**options).parquet(location)
    except BaseException:
        folder.remove()
        raise
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("n_rows")))
    return materialized_df, observation.get["n_rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Ignore other DataFrames."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize `next_df`, then release `previous_df`. Intended for iterative algorithms."""
    next_df = materialize(next_df)
    release(previous_df)
    return next_df


@contextmanager
def materialized(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize `rows` and release the result when the block exits."""
    materialized_df = materialize(rows, **options)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialized`, for many narrow rows: compressed, written and read in small partitions."""
    with use_small_partitions(rows.sparkSession), materialized(
        rows, compression=COMPRESSION
    ) as staged_df:
        yield staged_df
