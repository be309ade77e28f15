"""Manages a folder of related tables, such as a warehouse, and enforces their constraints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from starmart.operators.constraints import (
    Violations,
    raise_on_violations,
    find_insert_violations,
    find_key_conflicts,
    find_constraint_violations,
)
from starmart.operators.keys import union_all
from starmart.runtime.paths import SharedPath, generate_unique_name
from starmart.runtime.scratch import resolve_output_folder
from starmart.schema.table import TableSpec
from starmart.sources.tables import (
    COLUMNS_FILE,
    SIGN_COLUMN,
    PartitionOverwriteTable,
    Table,
    scan_folder,
    standing_rows,
)


class IncompleteLoadError(Exception):
    """Raised when a store has a load in progress or its last load failed."""


class Store:
    """A folder of tables, with nested stores for quarantined rows and audit trails."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self.spark = folder.spark

    @classmethod
    def at(
        cls, spark: SparkSession, location: str | None, purpose: str = "warehouse"
    ) -> Store:
        """Return the store at `location`, or a new one in the shared scratch space."""
        return cls(resolve_output_folder(spark, location, purpose))

    @property
    def quarantine(self) -> Store:
        """The store for rejected rows and their rejection reasons."""
        return Store(self.folder / "quarantine")

    @property
    def audit(self) -> Store:
        """The store for audit logs and data quality findings on incoming rows."""
        return Store(self.folder / "audit")

    @property
    def stream_progress(self) -> SharedPath:
        """The checkpoint location for streams that write to this store."""
        return self.folder / "_streams"

    @property
    def open_loads(self) -> list[str]:
        """The names of loads that have started but not yet succeeded."""
        return (self.folder / "_open").child_names()

    def begin_load(self, name: str) -> None:
        (self.folder / "_open" / name).make_folder()

    @contextmanager
    def loading(self, name: str, also_completes: Iterable[str] = ()) -> Iterator[None]:
        """Mark a multi-step load as in progress until this block, or a later run, succeeds."""
        self.begin_load(name)
        yield
        for load_name in {name, *also_completes}:
            (self.folder / "_open" / load_name).move_to(
                self.folder / "_done" / generate_unique_name() / load_name
            )

    def finished(self) -> Store:
        """Return this store, raising if a load is incomplete so readers never see partial data."""
        if names := ", ".join(self.open_loads):
            raise IncompleteLoadError(
                f"{self.folder.uri} has unfinished loads: {names}"
            )
        return self

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it if it does not exist."""
        table = Table(self.folder, spec)
        table.create()
        return table

    def fresh_table(self, spec: TableSpec) -> Table:
        """Recreate a table as empty. Existing data is archived, not deleted."""
        if spec in self:
            (self.folder / spec.name).set_aside()
        return self.table(spec)

    def monthly_table(self, spec: TableSpec) -> PartitionOverwriteTable:
        table = PartitionOverwriteTable(self.folder, spec)
        table.create()
        return table

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return scan_folder(self.folder / spec.name, spec.ddl).selectExpr(spec.columns)

    def __contains__(self, spec: TableSpec) -> bool:
        return (self.folder / spec.name / COLUMNS_FILE).exists()

    def table_names(self) -> list[str]:
        names = self.folder.child_names()
        return [name for name in names if (self.folder / name / COLUMNS_FILE).exists()]

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was created with."""
        folder = self.folder / name
        ddl = (folder / COLUMNS_FILE).read_text()
        df = scan_folder(folder, ddl).select(StructType.fromDDL(ddl).names)
        return standing_rows(df) if SIGN_COLUMN in df.columns else df

    def ids(self, name: str) -> DataFrame:
        """Return the table's first column, which is the one that foreign keys reference."""
        df = self.read(name)
        return df.select(df.columns[0])

    def recreate(self, specs: Iterable[TableSpec]) -> None:
        """Reset the store to empty tables for `specs`. Existing data is archived, not deleted."""
        table_paths = [self.folder / name for name in self.table_names()]
        archive_label = generate_unique_name()
        for path in (
            *table_paths,
            self.quarantine.folder,
            self.audit.folder,
            self.stream_progress,
        ):
            path.set_aside(archive_label)
        for spec in specs:
            self.table(spec)

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Append `df` atomically. If any row violates a constraint, raise and commit nothing."""
        table = self.table(spec)
        with table.appending(df) as staged_df:
            raise_on_violations(
                [
                    *self._violations(spec, staged_df),
                    *find_insert_violations(spec, staged_df, table.read()),
                ]
            )

    def validate(self, *specs: TableSpec) -> None:
        """Raise `ConstraintViolation` if a key, not-null or foreign key constraint is violated."""
        self.validate_additions(dict.fromkeys(specs, 0))

    def validate_additions(self, last_load_ids: dict[TableSpec, int]) -> None:
        """Like `validate`, but only for rows appended to each table after the given load ID."""
        violations = []
        for spec, last_load_id in last_load_ids.items():
            table = Table(self.folder, spec)
            if table.last_load > last_load_id:
                can_prune = spec.by_month and last_load_id
                df = table.scan(
                    table.months_added_after(last_load_id) if can_prune else None
                )
                new_df = df.filter(f"load > {last_load_id}")
                existing_df = df.filter(f"load <= {last_load_id}")
                violations += self._violations(spec, new_df)
                violations += (
                    find_key_conflicts(spec, new_df, existing_df)
                    if last_load_id
                    else []
                )
        if violations:
            raise_on_violations(violations)

    def _violations(self, spec: TableSpec, df: DataFrame) -> Violations:
        return find_constraint_violations(
            spec, df, {name: self.ids(name) for name in set(spec.parents.values())}
        )

    def row_counts(self, count_column: str = "n_rows") -> DataFrame:
        """Return one row per table, with its `table_name` and current row count in `count_column`."""
        count_dfs = [
            self.read(name).agg(
                lit(name).alias("table_name"), count("*").alias(count_column)
            )
            for name in self.table_names()
        ]
        if not count_dfs:
            return self.spark.createDataFrame(
                [], f"table_name string, {count_column} bigint"
            )
        return union_all(count_dfs)
