"""Spark session creation, scoped config overrides and parallelism helpers."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Split skewed join partitions across tasks, even if that adds a shuffle downstream.
_SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Upstream shuffle files are never read again once a table is written, so clean them up.
_WRITE_SETTINGS = {
    **_SKEW_JOIN_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Ids and timestamps expand 10x or more when decoded for a sort or hash table. This compressed size
# holds about a million such rows, which a task can process without spilling.
TARGET_PARTITION_BYTES = 16 << 20
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

SETTINGS = {
    **_SKEW_JOIN_SETTINGS,
    # Loads, batches and iterations reuse more plans than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session tuned for these jobs. Master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName("starmart")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


_settings_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings, restoring each when the last concurrent block using it exits."""
    with _settings_lock:
        for key, value in settings.items():
            if not _override_ref_counts[spark, key]:
                _original_settings[spark, key] = spark.conf.get(key, None)
                spark.conf.set(key, value)
            _override_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _override_ref_counts[spark, key] -= 1
                if not _override_ref_counts[spark, key]:
                    del _override_ref_counts[spark, key]
                    if (value := _original_settings.pop((spark, key))) is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def use_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable skew join handling and shuffle file cleanup for writes in this block, on any session."""
    return _override_settings(spark, _WRITE_SETTINGS)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition size settings at `TARGET_PARTITION_BYTES` in this block, keeping lower values."""

    def get_capped_size(key: str) -> str:
        size = spark.conf.get(key, None) or str(TARGET_PARTITION_BYTES)
        number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
        return str(
            min(
                int(number) * 1024 ** "bkmgtp".index(unit or "b"),
                TARGET_PARTITION_BYTES,
            )
        )

    return _override_settings(
        spark, {key: get_capped_size(key) for key in _PARTITION_SIZE_KEYS}
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in parallel threads, so small jobs do not leave the cluster idle.

    All steps have finished by the time this returns or raises.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before a step that costs much more per row than a shuffle.

    Spark sizes partitions by bytes, so such a step would otherwise run in only a few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession))
