"""Read interface to the star schema for reports, with or without a built warehouse.

Given a warehouse, reports read the stored facts. Given raw tables, the same facts are derived on
the fly, which incurs the cost of the joins and deduplication but persists nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.dates import cast_to_date
from starmart.plans.warehouse.dimensions import get_calendar_keys, members
from starmart.plans.warehouse.events import get_valid_events
from starmart.plans.warehouse.expenses import build_expense_facts
from starmart.plans.warehouse.revenue import build_revenue_facts, with_paid_at
from starmart.schema.raw import EVENT_FEED
from starmart.schema.star import (
    DIM_CALENDAR,
    DIM_EVENT,
    DIM_LOCATION,
    FACT_EXPENSE,
    FACT_REVENUE,
)
from starmart.schema.table import TableSpec
from starmart.sources.raw import Source
from starmart.sources.store import Store

REVENUE_COLUMNS = (
    "passenger_id",
    "paid_at",
    "full_date",
    "payment_method_id",
    "origin_id",
    "destination_id",
    "amount",
)
EXPENSE_COLUMNS = ("full_date", "employee_id", "vehicle_id", "expense_type", "amount")


@dataclass(frozen=True)
class StoredStarSchema:
    """Star schema read from a built warehouse, with calendar keys resolved to dates and timestamps."""

    warehouse: Store

    def dimension(self, spec: TableSpec) -> DataFrame:
        return self.warehouse[spec]

    def revenue(self) -> DataFrame:
        """Return one row per revenue fact, with `REVENUE_COLUMNS`."""
        return self.revenue_with_events().drop("event_id")

    def revenue_with_events(self) -> DataFrame:
        """Return `revenue` plus `event_id`, a foreign key to `dimension(DIM_EVENT)`."""
        facts = with_paid_at(self.warehouse[FACT_REVENUE], self.warehouse)
        return facts.select(*REVENUE_COLUMNS, "event_id")

    def expenses(self) -> DataFrame:
        """Return one row per expense fact, with `EXPENSE_COLUMNS`."""
        facts = self.warehouse[FACT_EXPENSE].join(
            get_calendar_keys(self.warehouse), "calendar_id"
        )
        return facts.select(*EXPENSE_COLUMNS)


@dataclass(frozen=True)
class DerivedStarSchema:
    """Star schema derived from raw tables, equivalent to `StoredStarSchema` after a build."""

    source: Source

    def dimension(self, spec: TableSpec) -> DataFrame:
        if spec is DIM_EVENT:
            # Line numbers sort in the same order as event ids, so no surrogate keys are generated.
            return get_valid_events(self.source[EVENT_FEED]).withColumn(
                "event_id", col("line_no")
            )
        return members(self.source, spec)

    def revenue(self) -> DataFrame:
        return self._revenue(None).select(*REVENUE_COLUMNS)

    def revenue_with_events(self) -> DataFrame:
        return self._revenue(self.dimension(DIM_EVENT)).select(
            *REVENUE_COLUMNS, "event_id"
        )

    def _revenue(self, events: DataFrame | None) -> DataFrame:
        return build_revenue_facts(self.source, events).withColumn(
            "full_date", cast_to_date("paid_at")
        )

    def expenses(self) -> DataFrame:
        return build_expense_facts(self.source).select(*EXPENSE_COLUMNS)


StarSchema = StoredStarSchema | DerivedStarSchema


def open_star_schema(spark: SparkSession, location: str) -> StarSchema:
    """Open a warehouse or raw table directory as a star schema. Raise if a load is incomplete."""
    store = Store.at(spark, location).finished()
    return (
        StoredStarSchema(store)
        if DIM_CALENDAR in store
        else DerivedStarSchema(Source(spark, location))
    )


def with_location(df: DataFrame, star: StarSchema, role: str) -> DataFrame:
    """Add `<role>_city` and `<role>_state`, where `role` is `origin` or `destination`."""
    locations = star.dimension(DIM_LOCATION).select("location_id", "city", "state")
    return df.join(
        locations.toDF(f"{role}_id", f"{role}_city", f"{role}_state"), f"{role}_id"
    )
