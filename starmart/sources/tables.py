"""Parquet tables with atomic commits, so readers never see a partial write.

    <store>/<table>/_columns                    the schema, available even if the table is empty
    <store>/<table>/load=3/                     one partition per append
    <store>/<table>/load=3/month=2025-01-01/    large tables are also partitioned by month

These are ordinary partitioned Parquet tables that any engine can read. Spark writes to a hidden
staging folder and a rename commits it, so the file system must support atomic folder renames. Each
table supports a single writer at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, map_from_arrays, pmod, xxhash64

from starmart.functions.dates import truncate_to_month
from starmart.operators.keys import (
    IdSet,
    first_per_key,
    probably_among,
    split_by_bloom_filter,
    split_repeats,
    union_all,
)
from starmart.runtime.paths import OwnedFolder, SharedPath, generate_unique_name
from starmart.runtime.scratch import COMPRESSION
from starmart.runtime.session import use_small_partitions, use_write_settings
from starmart.schema.table import Field, TableSpec

COLUMNS_FILE = "_columns"

ROWS_PER_FILE = 1_000_000

Transform = Callable[[DataFrame], DataFrame]

# Marker file listing the months that a load overwrites, kept until the old partitions are archived.
_REPLACES_FILE = "_replaces"

# In a merge-on-read table: 1 for an inserted row, -1 for the copy that retracts it.
SIGN_COLUMN = "_sign"


def count_rows_by_month(dates_df: DataFrame) -> dict[str, int]:
    counts_df = dates_df.groupBy(
        truncate_to_month(dates_df.columns[0]).alias("month")
    ).count()
    return dict(counts_df.selectExpr("string(month)", "count").collect())


def collect_distinct_months(dates_df: DataFrame) -> list[str]:
    """Collect the distinct months of a single date or timestamp column (at most 12 per year)."""
    return sorted(count_rows_by_month(dates_df))


def create_literal_df(
    spark: SparkSession,
    spec: TableSpec,
    values: Sequence[Sequence],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Create a DataFrame for `spec` from literal rows, mapped by position or to `columns`.

    Omitted columns are null.
    """
    values_by_column = {
        name: [row[i] for row in values]
        for i, name in enumerate(columns or spec.columns)
    }
    nulls = pa.nulls(len(values), pa.string())
    table = pa.table({name: values_by_column.get(name, nulls) for name in spec.columns})
    return conform_to_schema(spark.createDataFrame(table), spec)


def conform_to_schema(df: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Select the spec's columns by name and cast them to their declared types."""
    casts = (
        f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
        for field in spec.fields
    )
    return df.selectExpr(*casts, *extra_columns)


def fingerprint(df: DataFrame) -> Row:
    """Return `n_rows` and an order-independent checksum, to compare tables without a shuffle."""
    return df.agg(*fingerprint_aggregates(df.columns)).first()


def fingerprint_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return the `fingerprint` aggregates, so a job that already scans the rows can observe them."""
    row_hash = xxhash64(*columns, *(col(column).isNull() for column in columns))
    return [
        count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
    ]


def prefilter_by_keys(stored: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Prefilter `stored` to the rows that may match `keys_df`, which has at most `n_keys` keys.

    A join would shuffle every stored row, however few the keys. Building the Bloom filter shuffles
    one word per key, so it is only used when the stored rows far outnumber the keys.
    """
    return (
        probably_among(stored, keys_df, n_keys)
        if 2 * n_keys < stored.count()
        else stored
    )


def _get_last_load_id(folder: SharedPath) -> int:
    return max(
        (int(name.removeprefix("load=")) for name in folder.child_names("load=")),
        default=0,
    )


def scan_folder(
    folder: SharedPath, ddl: str, months: Sequence[str] | None = None
) -> DataFrame:
    reader = folder.spark.read.schema(ddl)
    # Pass explicit partition paths so that Spark does not list every file in the table.
    if months and (paths := folder.glob(f"load=*/month={{{','.join(months)}}}")):
        df = reader.option("basePath", folder.uri).parquet(*paths)
    else:
        df = reader.parquet(folder.uri)
    if "load" in df.columns:
        # Pin the snapshot: Spark treats two scans of a folder as identical, even after an append.
        last_load_id = _get_last_load_id(folder)
        df = df.filter(f"load <= {last_load_id}")
        if replaced_months := _read_replaced_months(folder / f"load={last_load_id}"):
            df = df.filter(
                (col("load") == last_load_id) | ~col("month").isin(replaced_months)
            )
    return df if months is None else df.filter(col("month").isin(months))


def _read_replaced_months(load_dir: SharedPath) -> list[str]:
    marker = load_dir / _REPLACES_FILE
    return marker.read_text().split() if marker.exists() else []


def standing_rows(signed: DataFrame) -> DataFrame:
    """Return the rows of a merge-on-read table that have not been retracted."""
    net_df = signed.groupBy(signed.drop(SIGN_COLUMN).columns).agg(
        F.sum(SIGN_COLUMN).alias(SIGN_COLUMN)
    )
    return net_df.filter(col(SIGN_COLUMN) > 0).drop(SIGN_COLUMN)


class _ParquetTable:
    def __init__(self, store_folder: SharedPath, spec: TableSpec):
        self.spec = spec
        self.folder = store_folder / spec.name

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not (self.folder / COLUMNS_FILE).exists():
            (self.folder / COLUMNS_FILE).write_text(self.spec.ddl)

    def _stage(
        self, df: DataFrame, *outer_partitions: str, widen: Transform | None = None
    ) -> OwnedFolder:
        partition_columns = (
            [*outer_partitions, "month"]
            if self.spec.by_month
            else list(outer_partitions)
        )
        if not widen:
            df = conform_to_schema(df, self.spec, *partition_columns)
        # Rebalancing splits a large month across tasks and writes a small one as a single file.
        rebalanced_df = (
            df.hint("rebalance", *map(col, partition_columns))
            if partition_columns
            else df
        )
        if widen:
            rebalanced_df = conform_to_schema(
                widen(rebalanced_df), self.spec, *partition_columns
            )
        return self._write(rebalanced_df, partition_columns)

    def _write(
        self, df: DataFrame, partition_columns: Sequence[str], **options: int
    ) -> OwnedFolder:
        staging_dir = OwnedFolder(self.folder / "_staging")
        writer = df.write.options(compression=COMPRESSION, **options).partitionBy(
            partition_columns
        )
        with use_write_settings(df.sparkSession), use_small_partitions(df.sparkSession):
            writer.mode("append").parquet(staging_dir.uri)
        return staging_dir


class Table(_ParquetTable):
    """An append-only table. Rows written to a `by_month` table must include a `month` column."""

    @property
    def last_load(self) -> int:
        """The ID of the latest load, or 0 if there is none."""
        return _get_last_load_id(self.folder)

    def months_added_after(self, load_id: int) -> list[str]:
        """Return the months written by loads after `load_id`, using only partition names."""
        return sorted(self.loads_per_month(after=load_id))

    def loads_per_month(self, after: int = 0) -> Counter[str]:
        load_dirs = (
            self.folder / f"load={n}" for n in range(after + 1, self.last_load + 1)
        )
        names = (
            name for load_dir in load_dirs for name in load_dir.child_names("month=")
        )
        return Counter(name.removeprefix("month=") for name in names)

    def scan(self, months: Sequence[str] | None = None) -> DataFrame:
        """Return a snapshot of the table with each row's `load`. Later appends are not visible."""
        partition_ddl = "load int, month date" if self.spec.by_month else "load int"
        return scan_folder(self.folder, f"{self.spec.ddl}, {partition_ddl}", months)

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        return self.scan(months).selectExpr(self.spec.columns)

    @contextmanager
    def appending(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage `df`, yield the staged rows, and commit them if the block succeeds."""
        staging_dir = self._stage(df)
        yield staging_dir.spark.read.schema(self.spec.ddl).parquet(
            staging_dir.uri
        ).select(self.spec.columns)
        self._publish(staging_dir)

    def append(self, df: DataFrame, widen: Transform | None = None) -> None:
        """Append `df` as a single load. An empty DataFrame creates no load.

        `widen` derives additional columns after the rebalance by month, so they are not shuffled.
        """
        self._publish(self._stage(df, widen=widen))

    def append_gathered(self, df: DataFrame) -> None:
        """Like `append`, but skip the shuffle. Each partition of `df` should hold a single month."""
        self._publish(self._write(conform_to_schema(df, self.spec, "month"), ["month"]))

    def append_once(self, df: DataFrame, change_id: str) -> None:
        """Append idempotently: do nothing if the latest load has the same `change_id`."""
        marker_name = f"_change-{change_id}"
        if not (self.folder / f"load={self.last_load}" / marker_name).exists():
            staging_dir = self._stage(df)
            (staging_dir / marker_name).write_text("")
            self._publish(staging_dir)

    def append_in_turns(
        self, df: DataFrame, batch_column: str, widen: Transform | None = None
    ) -> None:
        """Write `df` once, then commit one load per integer value of `batch_column`, in order."""
        staging_dir = self._stage(df, batch_column, widen=widen)
        names = staging_dir.child_names(f"{batch_column}=")
        for name in sorted(names, key=lambda name: int(name.partition("=")[2])):
            self._add_load(staging_dir / name)
        staging_dir.remove()

    def _publish(self, staging_dir: OwnedFolder) -> None:
        # Writing an empty DataFrame produces at most one empty file.
        has_rows = (
            staging_dir.child_names("month=")
            or len(staging_dir.child_names("part-")) > 1
        )
        if (
            has_rows
            or not staging_dir.spark.read.schema(self.spec.ddl)
            .parquet(staging_dir.uri)
            .isEmpty()
        ):
            self._add_load(staging_dir)
        else:
            staging_dir.remove()

    def _add_load(self, staging_dir: SharedPath) -> None:
        self.finish_rewrite()
        staging_dir.move_to(self.folder / f"load={self.last_load + 1}")

    def rewrite_months(
        self,
        df: DataFrame,
        rows_per_file: int = ROWS_PER_FILE,
        check: Callable[[DataFrame], None] | None = None,
        widen: Transform = lambda df: df,
        key: Sequence[str] | None = None,
    ) -> None:
        """Atomically overwrite the months present in `df`, unless `check` raises on the staged rows.

        Each file holds at most `rows_per_file` rows, and each month gets fewer than twice the
        minimum number of files. Replaced files are archived. `widen` works as in `append`; if it
        derives part of the primary key, pass a `key` that identifies rows before it is applied.
        """
        month_counts = count_rows_by_month(df.select("month"))
        if not month_counts:
            return
        # Each task writes several files sequentially, so at most one of its files is not full.
        tasks_per_month = [
            math.ceil(n / (2 * rows_per_file)) for n in month_counts.values()
        ]
        # Assign partition IDs explicitly, since hash partitioning collisions would cause skew.
        offset, n_partitions = (
            map_from_arrays(lit(list(month_counts)), lit(values))[
                col("month").cast("string")
            ]
            for values in ([0, *accumulate(tasks_per_month[:-1])], tasks_per_month)
        )
        partition_id = offset + pmod(
            xxhash64(*(key or self.spec.primary_key)), n_partitions
        )
        repartitioned_df = df.repartitionById(
            sum(tasks_per_month), partition_id.cast("int")
        )
        df = conform_to_schema(widen(repartitioned_df), self.spec, "month")
        staging_dir = self._write(df, ["month"], maxRecordsPerFile=rows_per_file)
        if check:
            check(staging_dir.spark.read.schema(df.schema).parquet(staging_dir.uri))
        (staging_dir / _REPLACES_FILE).write_text(" ".join(month_counts))
        self._add_load(staging_dir)
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Archive the partitions superseded by the latest load. Until then, scans skip them."""
        latest_load_dir = self.folder / f"load={self.last_load}"
        if months := _read_replaced_months(latest_load_dir):
            for load_dir in (
                self.folder / f"load={n}" for n in range(1, self.last_load)
            ):
                for name in load_dir.child_names("month="):
                    if name.removeprefix("month=") in months:
                        (load_dir / name).move_to(
                            self.folder / "_superseded" / load_dir.name / name
                        )
            (latest_load_dir / _REPLACES_FILE).move_to(latest_load_dir / "_replaced")

    def absent(
        self,
        df: DataFrame,
        key: Sequence[str] | None = None,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows of `df` whose `key` (default: the primary key) is not in the table.

        `within` holds each row's date and enables partition pruning: only those months are read.
        """
        if not self.last_load:
            return df
        key = list(key or self.spec.primary_key)
        if within is None:
            return df.join(self.scan(), key, "left_anti")
        return df.join(self.rivals_of(df.select(key), within), key, "left_anti")

    def absent_by_id(self, df: DataFrame, id_column: str) -> DataFrame:
        """Like `absent`, but for a single integer key column, which is looked up in an `IdSet`."""
        if not self.last_load:
            return df
        flagged_df = IdSet(self.scan().select(id_column), keep=True).flag(
            df, id_column, "_is_stored"
        )
        return flagged_df.filter("NOT _is_stored").drop("_is_stored")

    def rivals_of(self, keys_df: DataFrame, within: DataFrame) -> DataFrame:
        """Return the stored rows that may match `keys_df`, reading only the months in `within`."""
        month_counts = count_rows_by_month(within)
        return prefilter_by_keys(
            self.scan(list(month_counts)), keys_df, sum(month_counts.values())
        )

    def append_absent(self, df: DataFrame, within: DataFrame | None = None) -> None:
        """Append the rows whose primary key is new. `df` must not contain duplicate keys."""
        self.append(self.absent(df, within=within))

    def insert_ignore(
        self, df: DataFrame, order: Sequence[str] = (), within: DataFrame | None = None
    ) -> None:
        """Append the first row by `order` for each new primary key, skipping existing keys."""
        self.append(
            first_per_key(self.absent(df, within=within), self.spec.primary_key, order)
        )


class MergeOnReadTable:
    """A `by_month` table with row-level updates, whose cost is proportional to the changes.

    An update appends the new rows and a retraction for each old row. Reads return only live rows.
    A month is compacted once retractions make up a large share of it.
    """

    # Compact a month when retractions exceed this fraction of its stored rows.
    MAX_RETRACTED_SHARE = 0.2

    def __init__(self, store_folder: SharedPath, spec: TableSpec, time_column: str):
        """Open or create the table. Rows are partitioned by the month of `time_column`."""
        self.spec, self.moment = spec, time_column
        self.log = Table(
            store_folder,
            replace(spec, fields=(*spec.fields, Field(SIGN_COLUMN, "int"))),
        )
        self.log.create()

    def read(self, prefilter: Transform | None = None) -> DataFrame:
        """Return the live rows. `prefilter` can filter on any column or `month` before the merge."""
        if prefilter:
            return standing_rows(
                prefilter(self.log.scan()).select(self.log.spec.columns)
            )
        # Most rows were never updated, so they can bypass the shuffle.
        unique_df, updated_df = split_repeats(self.log.read(), self.spec.columns)
        return (
            unique_df.filter(col(SIGN_COLUMN) > 0)
            .drop(SIGN_COLUMN)
            .unionByName(standing_rows(updated_df))
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame, change_id: str) -> None:
        """Replace the stored rows `old_df` with `new_df`. Retrying the last `change_id` is a no-op."""
        old_df = conform_to_schema(old_df, self.spec)
        new_df = conform_to_schema(new_df, self.spec)
        inserts_df, maybe_unchanged_df = split_by_bloom_filter(
            new_df.withColumn(SIGN_COLUMN, lit(1)), old_df, old_df.count()
        )
        signed_df = union_all(
            [maybe_unchanged_df, old_df.withColumn(SIGN_COLUMN, lit(-1))]
        )
        net_df = signed_df.groupBy(self.spec.columns).agg(
            F.sum(SIGN_COLUMN).alias(SIGN_COLUMN)
        )
        changes_df = inserts_df.unionByName(net_df.filter(col(SIGN_COLUMN) != 0))
        self.log.append_once(
            changes_df.withColumn("month", truncate_to_month(self.moment)), change_id
        )

    def compact(self) -> None:
        """Compact the months in the latest update that exceed `MAX_RETRACTED_SHARE`.

        That update must not be retried afterwards.
        """
        updated_df = self.log.scan(self.log.months_added_after(self.log.last_load - 1))
        needs_compaction = (
            avg((col(SIGN_COLUMN) < 0).cast("int")) > self.MAX_RETRACTED_SHARE
        )
        month_flags_df = updated_df.groupBy("month").agg(
            needs_compaction.alias("is_wasteful")
        )
        if months_to_compact := collect_distinct_months(
            month_flags_df.filter("is_wasteful").select("month")
        ):
            live_df = standing_rows(self.log.scan(months_to_compact).drop("load"))
            self.log.rewrite_months(live_df.withColumn(SIGN_COLUMN, lit(1)))


class PartitionOverwriteTable(_ParquetTable):
    """A `by_month` table that is updated by overwriting whole month partitions."""

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        return scan_folder(self.folder, f"{self.spec.ddl}, month date", months)

    def replace_months(
        self, df: DataFrame, months: Iterable[str] = (), change_id: str | None = None
    ) -> None:
        """Overwrite each month present in `df`, and truncate any others listed in `months`.

        The change is fully staged before any partition is modified. Retrying a `change_id` only
        finishes committing the originally staged data, so each change is applied exactly once.
        """
        change_id = change_id or generate_unique_name()
        change_dir = self.folder / "_changes" / change_id
        if not change_dir.exists():
            staging_dir = self._stage(df)
            for month in months:
                (staging_dir / f"month={month}").make_folder()
            staging_dir.move_to(change_dir)
        for name in change_dir.child_names("month="):
            (change_dir / name).supersede(self.folder / name, change_id)
