"""Incremental ingestion from an inbox of Parquet files: `<inbox>/<delivery>/<table>/*.parquet`.

A producer writes a delivery elsewhere, then moves its directory into the inbox. Each job run
processes everything that arrived since its last checkpoint and stops, so jobs should be scheduled.
Deliveries are processed in name order and grouped into batches up to a byte limit. A delivery is
never split, because key conflicts among one day's rows must be resolved within a single batch.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, expr, split

from starmart.operators.keys import union_all
from starmart.runtime.paths import OwnedFolder, SharedPath
from starmart.runtime.scratch import COMPRESSION
from starmart.schema.raw import (
    EVENT_PAGE,
    MAINTENANCE,
    PAYROLL,
    TICKET,
    TRIP_SUGGESTION,
)
from starmart.schema.table import TableSpec
from starmart.sources.raw import Source
from starmart.sources.store import Store

# Default batch size limit, in bytes of Parquet.
BATCH_BYTES = 1 << 30

# Minimum number of deliveries in a backfill, which splits the history into roughly batch-sized parts.
MIN_BACKFILL_DELIVERIES = 3

# Numeric SQL expression that sorts each table's rows by arrival.
ARRIVAL_ORDER = {
    TICKET: "unix_date(recorded_on)",
    MAINTENANCE: "unix_date(recorded_on)",
    PAYROLL: "unix_date(recorded_on)",
    TRIP_SUGGESTION: "unix_date(date(suggested_at))",
    EVENT_PAGE: "page_id",
}


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, indexed by table spec. The `id` is stable across retries."""

    rows: DataFrame
    id: str

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return self.rows.filter(col("table_name") == spec.name).select(spec.columns)


@dataclass(frozen=True)
class Stream:
    """A named consumer of `tables` that checkpoints its progress in the target `store`."""

    name: str
    tables: Sequence[TableSpec]
    store: Store
    batch_bytes: int = BATCH_BYTES

    @property
    def memory(self) -> Store:
        """The store for this stream's private state tables."""
        return Store(self.store.stream_progress / self.name)

    def run(
        self,
        handler: Callable[[MicroBatch], None],
        source: Source,
        inbox_dir: str | None,
    ) -> None:
        """Process new deliveries in `inbox_dir`, or backfill from `source` if there is no inbox.

        The last batch is replayed after a failure, so `handler` must be idempotent.
        """
        if inbox_dir is None:
            self._backfill(source, handler)
        else:
            inbox = SharedPath(source.spark, str(inbox_dir))
            for deliveries in _group_by_byte_limit(
                inbox, self._waiting(inbox), self.batch_bytes
            ):
                self._take_in(inbox, deliveries, handler)

    def _waiting(self, inbox: SharedPath) -> list[str]:
        processed = set((self.memory.folder / "taken").child_names())
        pending = (
            name
            for name in inbox.child_names()
            if name not in processed and name[0] not in "._"
        )
        return sorted(pending, key=lambda name: (len(name), name))

    def _backfill(self, source: Source, handler: Callable[[MicroBatch], None]) -> None:
        """Replay a copy of the history through a temporary inbox, resuming an interrupted backfill."""
        history_dir = self.memory.folder / "history"
        existing_inboxes = (
            history_dir / name / "inbox" for name in history_dir.child_names()
        )
        inbox = next(filter(self._waiting, existing_inboxes), None)
        staging_dir = None
        if inbox is None:
            staging_dir = OwnedFolder(history_dir)
            inbox = _build_backfill_inbox(
                source, self.tables, self.batch_bytes, staging_dir
            )
        for delivery in self._waiting(inbox):
            self._take_in(inbox, [delivery], handler)
        if staging_dir:
            staging_dir.remove()

    def _take_in(
        self,
        inbox: SharedPath,
        deliveries: Sequence[str],
        handler: Callable[[MicroBatch], None],
    ) -> None:
        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = inbox.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(MicroBatch(batch_df, f"{query_id}-{batch_id}"))

        query = (
            self._arrivals(inbox, deliveries)
            .writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", (self.memory.folder / "checkpoint").uri)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        for name in deliveries:
            (self.memory.folder / "taken" / name).make_folder()

    def _arrivals(self, inbox: SharedPath, deliveries: Sequence[str]) -> DataFrame:
        """Read all tables from one file listing, so a delivery is never split across batches."""
        column_types = {
            field.name: field.type for spec in self.tables for field in spec.fields
        }
        return (
            inbox.spark.readStream.schema(
                ", ".join(map(" ".join, column_types.items()))
            )
            # By default, Spark skips files more than a week older than the newest one it has seen.
            .option("maxFileAge", "36500d")
            .parquet(
                (
                    inbox
                    / _build_glob(deliveries)
                    / _build_glob([t.name for t in self.tables])
                ).uri
            )
            .withColumn("table_name", element_at(split("_metadata.file_path", "/"), -2))
        )


def _build_glob(names: Sequence[str]) -> str:
    """Return a glob pattern that matches exactly the given names."""
    return (
        "{"
        + ",".join(re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name) for name in names)
        + "}"
    )


def _group_by_byte_limit(
    inbox: SharedPath, names: Sequence[str], max_bytes: int
) -> Iterator[list[str]]:
    """Group consecutive deliveries up to `max_bytes`. An oversized delivery gets its own group."""
    group, n_bytes = [], 0
    for name in names:
        size = (inbox / name).size()
        if group and n_bytes + size > max_bytes:
            yield group
            group, n_bytes = [], 0
        group.append(name)
        n_bytes += size
    if group:
        yield group


def _build_backfill_inbox(
    source: Source,
    tables: Sequence[TableSpec],
    batch_bytes: int,
    staging_dir: SharedPath,
) -> SharedPath:
    """Build an inbox that holds all rows of `tables`, with deliveries named in arrival order."""
    n_parts = max(
        math.ceil(sum(map(source.size, tables)) / batch_bytes), MIN_BACKFILL_DELIVERIES
    )
    arrival_keys = union_all(
        source[spec].selectExpr(f"{ARRIVAL_ORDER[spec]} AS n") for spec in tables
    )
    quantiles = arrival_keys.approxQuantile(
        "n", [n / n_parts for n in range(1, n_parts)], 0.03 / n_parts
    )
    splits = [
        -math.inf,
        *sorted({quantile + 0.5 for quantile in quantiles or [0]}),
        math.inf,
    ]
    bucketizer = Bucketizer(splits=splits, inputCol="n", outputCol="part")

    tmp_inbox = staging_dir / "packed"
    tmp_inbox.make_folder()
    for spec in tables:
        table_dir = staging_dir / spec.name
        bucketed_df = bucketizer.transform(
            source[spec].withColumn("n", expr(ARRIVAL_ORDER[spec]))
        )
        writer = bucketed_df.selectExpr(
            *spec.columns, "int(part) AS part"
        ).write.partitionBy("part")
        writer.parquet(table_dir.uri, compression=COMPRESSION)
        for name in table_dir.child_names("part="):
            delivery = f"{staging_dir.name}-{name.removeprefix('part=')}"
            (table_dir / name).move_to(tmp_inbox / delivery / spec.name)
    tmp_inbox.move_to(staging_dir / "inbox")
    return staging_dir / "inbox"
