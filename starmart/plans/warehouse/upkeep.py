"""Warehouse maintenance: small-file compaction, stale revenue correction and restore from export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    input_file_name,
    lit,
    struct,
)

from starmart.functions.dates import expand_time_of_day, truncate_to_month
from starmart.functions.money import total
from starmart.operators.keys import top_n_per_key, union_all, bloom_anti_join
from starmart.plans.warehouse.build import FULL_LOAD, summary
from starmart.plans.warehouse.dimensions import insert_missing_dates, get_calendar_keys
from starmart.plans.warehouse.events import EVENT_JOIN_KEY
from starmart.plans.warehouse.revenue import (
    PURCHASE_KEY,
    load_revenue_dimensions,
    build_trip_lookup,
    build_ticket_parent_keys,
    with_fact_keys,
    with_paid_at,
    with_rejection_reason,
    with_trip_columns,
)
from starmart.runtime.paths import SharedPath
from starmart.runtime.scratch import COMPRESSION, materialize, release, staged
from starmart.runtime.session import run_concurrently
from starmart.schema.raw import TICKET, TRIP
from starmart.schema.star import (
    DIM_EVENT,
    DIM_LOCATION,
    DIM_PASSENGER,
    DIMENSIONS,
    FACT_REVENUE,
    FACTS,
    WAREHOUSE_TABLES,
)
from starmart.schema.table import ID, MONEY, TIMESTAMP, Field, TableSpec
from starmart.sources.csv import read_csv
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.sources.tables import (
    ROWS_PER_FILE,
    Table,
    fingerprint,
    collect_distinct_months,
)

_CORRECTED_COLUMN_TYPES = {
    "origin_id": ID,
    "destination_id": ID,
    "amount": MONEY,
    "line_no": ID,
}

REVENUE_CORRECTION = TableSpec(
    "revenue_correction",
    primary_key=PURCHASE_KEY,
    fields=(
        Field("passenger_id", ID),
        Field("paid_at", TIMESTAMP),
        *(
            Field(f"{prefix}_{name}", data_type, required=name != "line_no")
            for name, data_type in _CORRECTED_COLUMN_TYPES.items()
            for prefix in ("old", "new")
        ),
    ),
)


class CompactionMismatchError(Exception):
    """Raised when compacted files do not contain the same rows as the original files."""


def compact_facts(
    spark: SparkSession, warehouse_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the small files that repeated loads leave in the fact tables, preserving all rows.

    A month partition is skipped if no file exceeds `rows_per_file` and it has fewer than twice the
    required number of files. Replaced files are moved to the table's `_superseded` directory.
    Return the row count, total amount and file count of each month after compaction.
    """
    warehouse = Store.at(spark, warehouse_dir).finished()
    tables = [warehouse.table(spec) for spec in FACTS]
    run_concurrently(
        spark, *(partial(_compact_table, table, rows_per_file) for table in tables)
    )
    return union_all(map(_summarize_file_layout, tables)).drop("largest_file")


def _summarize_file_layout(table: Table) -> DataFrame:
    df = table.scan().withColumn("file", input_file_name())
    file_stats = df.groupBy("month", "file").agg(
        count("*").alias("n"), F.sum("amount").alias("sum")
    )
    return file_stats.groupBy(lit(table.spec.name).alias("table_name"), "month").agg(
        F.sum("n").alias("n_rows"),
        total("sum").alias("total_amount"),
        count("*").alias("n_files"),
        F.max("n").alias("largest_file"),
    )


def _compact_table(table: Table, rows_per_file: int) -> None:
    table.finish_rewrite()
    is_fragmented = col("n_files") >= 2 * ceil(col("n_rows") / rows_per_file)
    months_to_compact = _summarize_file_layout(table).filter(
        is_fragmented | (col("largest_file") > rows_per_file)
    )
    original_df = table.scan(
        collect_distinct_months(months_to_compact.select("month"))
    ).drop("load")

    def verify_fingerprint(compacted_df: DataFrame) -> None:
        if fingerprint(compacted_df) != fingerprint(original_df):
            raise CompactionMismatchError(f"{table.folder.uri} was left as it is")

    table.rewrite_months(original_df, rows_per_file, verify_fingerprint)


def correct_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Upsert revenue facts to match a full rebuild and return the corrections to existing facts.

    Loads are insert-only, so a late-arriving event, or a late ticket with a lower trip id, leaves a
    fact stale. Missing facts are also inserted, and dimension ids are preserved. Only the affected
    month partitions are rewritten, all in one step. The corrections are also appended to the
    warehouse's `audit` store.
    """
    source = Source(spark, source_dir)
    warehouse = Store.at(spark, warehouse_dir).finished()
    run_concurrently(
        spark,
        lambda: insert_missing_dates(warehouse, source, (TICKET, TRIP)),
        lambda: load_revenue_dimensions(warehouse, source),
    )
    fact_table = warehouse.table(FACT_REVENUE)
    changes = _find_changed_revenue(warehouse, source)
    try:
        updates = changes.filter("old IS NOT NULL")
        corrections = materialize(_build_correction_records(updates, warehouse))
        audit_table = warehouse.audit.table(REVENUE_CORRECTION)
        audit_table.append(corrections.subtract(audit_table.read()))
        stored_facts = with_paid_at(
            fact_table.scan(collect_distinct_months(changes.select("month"))), warehouse
        )
        merged_facts = union_all(
            [
                bloom_anti_join(
                    stored_facts, updates.select(*PURCHASE_KEY), updates.count()
                ),
                changes,
            ]
        )
        add_keys = partial(with_fact_keys, warehouse=warehouse)
        fact_table.rewrite_months(
            merged_facts.drop("calendar_id"), widen=add_keys, key=PURCHASE_KEY
        )
    finally:
        release(changes)
    return corrections


def _find_changed_revenue(warehouse: Store, source: Source) -> DataFrame:
    """Return the facts a rebuild would add or change, with any stored values in `old`."""
    # A rebuild assigns event ids in line order, whereas late-arriving events were given higher ids.
    line_order = [asc_nulls_last("line_no"), "event_id"]
    events = top_n_per_key(warehouse[DIM_EVENT], EVENT_JOIN_KEY, line_order, 1)
    trip_lookup = build_trip_lookup(source[TRIP], warehouse[DIM_LOCATION], events)
    fact_values = struct("origin_id", "destination_id", "amount", "event_id")
    stored_facts = with_paid_at(warehouse[FACT_REVENUE], warehouse).select(
        *PURCHASE_KEY, fact_values.alias("old")
    )
    with staged(trip_lookup) as trips:
        validated = with_rejection_reason(
            source[TICKET], build_ticket_parent_keys(trips, warehouse[DIM_PASSENGER])
        )
        valid_tickets = validated.filter("reason IS NULL AND paid_at IS NOT NULL")
        # Deduplication and the join to stored facts share one shuffle on the purchase key.
        deduplicated = valid_tickets.groupBy(*PURCHASE_KEY).agg(
            F.min("trip_id").alias("trip_id")
        )
        expected_facts = with_trip_columns(
            deduplicated.join(stored_facts, list(PURCHASE_KEY), "left"), trips
        )
        changes = expected_facts.filter(~fact_values.eqNullSafe(col("old"))).drop(
            "trip_id", "is_routed"
        )
        changes_with_month = changes.withColumn("month", truncate_to_month("paid_at"))
        return materialize(changes_with_month, compression=COMPRESSION)


def _build_correction_records(changes: DataFrame, warehouse: Store) -> DataFrame:
    event_lines = warehouse[DIM_EVENT].select("event_id", "line_no")
    field_names = changes.schema["old"].dataType.names
    changes = changes.withColumn("new", struct(*field_names))
    for prefix in ("old", "new"):
        changes = changes.withColumns(
            {f"{prefix}_{name}": col(prefix)[name] for name in field_names}
        )
        join_key = f"{prefix}_event_id"
        changes = changes.join(
            event_lines.toDF(join_key, f"{prefix}_line_no"), join_key, "left"
        )
    return changes.select(REVENUE_CORRECTION.columns)


def restore_warehouse(
    spark: SparkSession, export_dir: str, warehouse_dir: str
) -> DataFrame:
    """Restore a typed warehouse from a CSV export, preserving ids, and return its table sizes.

    Each table is a directory of files or a single `<table>.csv`. A missing table, malformed record
    or key violation fails the job, and the warehouse is marked incomplete until a restore succeeds.
    """
    export_root = SharedPath(spark, str(export_dir))
    warehouse = Store.at(spark, warehouse_dir)
    paths = {spec: _find_export_path(export_root, spec) for spec in WAREHOUSE_TABLES}

    def restore_table(spec: TableSpec) -> None:
        df = read_csv(paths[spec], spec.ddl)
        if spec in FACTS:
            key_columns = {
                "month": truncate_to_month("full_date"),
                "time_of_day": expand_time_of_day("time_of_day"),
            }
            df = df.join(
                get_calendar_keys(warehouse), "calendar_id", "left"
            ).withColumns(key_columns)
        warehouse.table(spec).append(df)

    with warehouse.loading(FULL_LOAD, warehouse.open_loads):
        warehouse.recreate(WAREHOUSE_TABLES)
        for specs in (DIMENSIONS, FACTS):
            run_concurrently(spark, *(partial(restore_table, spec) for spec in specs))
        warehouse.validate(*WAREHOUSE_TABLES)
    return summary(warehouse)


def _find_export_path(export_root: SharedPath, spec: TableSpec) -> SharedPath:
    for path in (export_root / spec.name, export_root / f"{spec.name}.csv"):
        if path.exists() and path.size():
            return path
    raise FileNotFoundError(f"{export_root.uri} lacks {spec.name}")
