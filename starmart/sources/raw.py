"""Reads the input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.runtime.paths import SharedPath
from starmart.schema.raw import ADMIN_STAFF, DRIVER, EMPLOYEE
from starmart.schema.table import TableSpec

# The staff tables are derived from boolean flags on the employee table.
STAFF_FLAGS = {DRIVER: "is_driver", ADMIN_STAFF: "is_admin"}


@dataclass(frozen=True)
class Source:
    """A folder with one Parquet file or folder per table, named `<table>.parquet` or `<table>`."""

    spark: SparkSession
    location: str
    recorded_since: date | None = None
    recorded_before: date | None = None
    substitutes: Mapping[TableSpec, DataFrame] = field(default_factory=dict)
    # A feed delivered as a file may have been re-sorted, so its line numbers are not stable keys.
    feed_keeps_its_lines: bool = True

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        if spec in STAFF_FLAGS:
            return self[EMPLOYEE].filter(STAFF_FLAGS[spec]).select(spec.columns)
        df = self.substitutes.get(spec)
        if df is None:
            df = self.spark.read.schema(spec.ddl).parquet(self._path(spec).uri)
        if self.recorded_since and "recorded_on" in spec.columns:
            df = df.filter(col("recorded_on") >= self.recorded_since)
        if self.recorded_before and "recorded_on" in spec.columns:
            df = df.filter(col("recorded_on") < self.recorded_before)
        return df.selectExpr(spec.columns)

    def __contains__(self, spec: TableSpec) -> bool:
        return spec in self.substitutes or self._path(spec).exists()

    def present(self, specs: Iterable[TableSpec]) -> list[TableSpec]:
        """Return the `specs` that exist as standalone input tables. Raise if there are none."""
        available = [spec for spec in specs if spec not in STAFF_FLAGS and spec in self]
        if not available:
            raise FileNotFoundError(f"no input tables in {self.location}")
        return available

    def require(self, specs: Iterable[TableSpec]) -> None:
        """Fail fast if a table is missing, before the job overwrites anything."""
        if missing := [spec.name for spec in specs if spec not in self]:
            raise FileNotFoundError(f"{self.location} lacks {', '.join(missing)}")

    def size(self, spec: TableSpec) -> int:
        """Return the table's size in bytes."""
        return self._path(spec).size()

    def _path(self, spec: TableSpec) -> SharedPath:
        folder = SharedPath(self.spark, str(self.location))
        table_path = folder / spec.name
        return table_path if table_path.exists() else folder / f"{spec.name}.parquet"

    def as_of(self, cutoff_date: date) -> Source:
        """Return a point-in-time view that excludes rows recorded on or after `cutoff_date`."""
        return replace(self, recorded_before=cutoff_date)

    def replacing(self, spec: TableSpec, df: DataFrame) -> Source:
        """Return a copy of this source with the table for `spec` overridden by `df`."""
        return replace(self, substitutes={**self.substitutes, spec: df})
