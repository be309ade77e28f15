"""Validates signups and loads them as passengers.

Each job writes its decisions to an audit log before applying them. Logged signups are not
re-evaluated, so jobs are idempotent and safe to restart after a failure. The jobs are
alternatives: each needs its own store, and a batch must be complete when it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    length,
    lit,
    nullif,
    rpad,
    rtrim,
    substring,
    when,
)

from starmart.functions.dates import parse_iso_date
from starmart.functions.text import normalize_tax_id, stored_length
from starmart.operators.claims import find_rejected_claimants
from starmart.operators.constraints import any_null
from starmart.operators.graph import connected_components
from starmart.operators.keys import (
    first_per_key,
    flag_existing_keys,
    aggregate_by_key,
    union_all,
)
from starmart.plans.warehouse.dimensions import insert_new_members
from starmart.runtime.scratch import materialize
from starmart.runtime.session import run_concurrently
from starmart.schema.raw import PASSENGER, PASSENGER_SIGNUP
from starmart.schema.star import DIM_PASSENGER
from starmart.schema.table import ID, REASON_FIELD, TEXT, Field, TableSpec
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.sources.tables import Table

MAX_NAME_LENGTH = PASSENGER.max_lengths["name"]
MAX_TAX_ID_LENGTH = PASSENGER.max_lengths["tax_id"]

_SIGNUP_ID_FIELD = Field("signup_id", ID)
_OUTCOME_FIELD = Field("outcome", TEXT)

REJECTED_SIGNUP = PASSENGER_SIGNUP.side_table(REASON_FIELD)
TYPED_SIGNUP = TableSpec(
    "typed_signup", ("signup_id",), (_SIGNUP_ID_FIELD, *PASSENGER.fields)
)
SIGNUP_AUDIT_LOG = TableSpec(
    "signup_outcome", ("signup_id",), (_SIGNUP_ID_FIELD, _OUTCOME_FIELD)
)
BATCH_AUDIT_LOG = TableSpec(
    "batch_outcome",
    ("batch_id",),
    (Field("batch_id", ID), Field("n_rows", "bigint"), _OUTCOME_FIELD),
)
DIMENSION_AUDIT_LOG = PASSENGER_SIGNUP.side_table(_OUTCOME_FIELD)


def normalized_tax_id() -> Column:
    """Returns the tax id normalized for comparison: no dots, hyphens or trailing spaces."""
    return rtrim(normalize_tax_id("tax_id"))


def _signup_rejection_reason() -> Column:
    is_too_long = (length(normalized_tax_id()) > MAX_TAX_ID_LENGTH) | (
        stored_length("name") > MAX_NAME_LENGTH
    )
    return (
        when(any_null(PASSENGER.columns), "missing_value")
        .when(parse_iso_date("birth_date").isNull(), "bad_date")
        .when(is_too_long, "too_long")
    )


def _cast_to_passenger_schema(signups: DataFrame) -> DataFrame:
    """Casts valid signups to the passenger schema. Truncation and padding affect only spaces."""
    return signups.select(
        "signup_id",
        "passenger_id",
        substring("name", 1, MAX_NAME_LENGTH).alias("name"),
        rpad(normalized_tax_id(), MAX_TAX_ID_LENGTH, " ").alias("tax_id"),
        parse_iso_date("birth_date").alias("birth_date"),
    )


def _store_signups(store: Store, table: Table, signups: DataFrame) -> None:
    """Casts and appends signups with a null `reason` to `table`; quarantines the rest unchanged."""
    quarantine = store.quarantine.table(REJECTED_SIGNUP)
    is_accepted = col("reason").isNull()
    run_concurrently(
        store.spark,
        lambda: table.append_absent(
            _cast_to_passenger_schema(signups.filter(is_accepted))
        ),
        lambda: quarantine.append_absent(signups.filter(~is_accepted)),
    )


def _copy_passenger_table(store: Store, source: Source) -> Table:
    passengers = store.table(PASSENGER)
    passengers.append_absent(source[PASSENGER])
    return passengers


def _find_key_conflicts(
    signups: DataFrame, passengers: Table, claimant_column: str
) -> DataFrame:
    """Returns the signups or batches whose id or tax id is already taken when processed in order."""
    incoming = signups.withColumn("tax_id", normalized_tax_id())
    existing = passengers.read().withColumn("tax_id", normalized_tax_id())
    return find_rejected_claimants(
        incoming, existing, claimant_column, ["passenger_id", "tax_id"]
    )


def conform_signups(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Casts valid signups to the passenger schema, and reports the `problem` of invalid ones."""
    store = Store.at(spark, store_dir, "signups")
    signups = Source(spark, source_dir)[PASSENGER_SIGNUP]
    _store_signups(
        store,
        store.table(TYPED_SIGNUP),
        signups.withColumn("reason", _signup_rejection_reason()),
    )
    rejected = store.quarantine[REJECTED_SIGNUP].selectExpr(
        "signup_id", "reason AS problem"
    )
    return union_all([store[TYPED_SIGNUP], rejected])


def register_passengers(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Inserts signups in arrival order, skipping those whose id or tax id is already taken."""
    source = Source(spark, source_dir)
    store = Store.at(spark, store_dir, "signups")
    passengers = _copy_passenger_table(store, source)
    audit_log = store.audit.table(SIGNUP_AUDIT_LOG)
    signups = source[PASSENGER_SIGNUP].withColumn("reason", _signup_rejection_reason())

    pending = audit_log.absent(signups)
    is_valid = col("reason").isNull()
    conflicts = _find_key_conflicts(pending.filter(is_valid), passengers, "signup_id")
    outcome = (
        when(~is_valid, "invalid").when(col("refused"), "skipped").otherwise("inserted")
    )
    flagged = flag_existing_keys(pending, "signup_id", conflicts, "refused")
    audit_log.append(flagged.withColumn("outcome", outcome))

    with_outcomes = signups.join(audit_log.read(), "signup_id")
    _store_signups(store, passengers, with_outcomes.filter(col("outcome") != "skipped"))
    return audit_log.read()


def append_signup_batches(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Appends signup batches in order, all or nothing: any violation rejects the whole batch."""
    source = Source(spark, source_dir)
    store = Store.at(spark, store_dir, "signups")
    passengers = _copy_passenger_table(store, source)
    audit_log = store.audit.table(BATCH_AUDIT_LOG)
    signups = source[PASSENGER_SIGNUP]

    aggregates = count("*").alias("n_rows"), bool_and(
        _signup_rejection_reason().isNull()
    ).alias("is_valid")
    batches = materialize(
        audit_log.absent(signups.groupBy("batch_id").agg(*aggregates))
    )
    candidates = signups.join(batches.filter("is_valid"), "batch_id", "left_semi")
    flagged = flag_existing_keys(
        batches,
        "batch_id",
        _find_key_conflicts(candidates, passengers, "batch_id"),
        "refused",
    )
    outcome = when(~col("is_valid"), "invalid").when(col("refused"), "conflict")
    audit_log.append(flagged.withColumn("outcome", outcome.otherwise("appended")))

    with_outcomes = signups.join(audit_log.read(), "batch_id")
    reason = nullif(col("outcome"), lit("appended"))
    _store_signups(store, passengers, with_outcomes.withColumn("reason", reason))
    return audit_log.read()


def merge_signups_into_dim_passenger(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Inserts the earliest signup for each new passenger id into the passenger dimension.

    Returns the dimension with each row's originating `signup_id`, if any. Incomplete and skipped
    signups are retained in the audit log.
    """
    source = Source(spark, source_dir)
    warehouse = Store.at(spark, warehouse_dir)
    dimension = insert_new_members(warehouse, source, DIM_PASSENGER)
    audit_log = warehouse.audit.table(DIMENSION_AUDIT_LOG)

    pending = audit_log.absent(source[PASSENGER_SIGNUP])
    is_incomplete = any_null(DIM_PASSENGER.columns)
    earliest = first_per_key(
        pending.filter(~is_incomplete), ["passenger_id"], ["signup_id"]
    )
    ids_to_insert = dimension.absent(earliest).select("signup_id")
    flagged = flag_existing_keys(pending, "signup_id", ids_to_insert, "wins")
    outcome = (
        when(is_incomplete, "set_aside")
        .when(col("wins"), "inserted")
        .otherwise("skipped")
    )
    audit_log.append(flagged.withColumn("outcome", outcome))

    inserted = audit_log.read().filter(col("outcome") == "inserted")
    dimension.append_absent(inserted)
    lineage = inserted.select("passenger_id", "signup_id")
    return dimension.read().join(lineage, "passenger_id", "left")


def signup_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups signups that are transitively linked by a shared id or tax id, for review.

    Empty and all-zero tax ids are placeholders and do not create links.
    """
    signups = Source(spark, source_dir)[PASSENGER_SIGNUP]
    matchable_tax_id = when(normalized_tax_id().rlike("[^0]"), normalized_tax_id())

    def build_edges(identifier: Column) -> DataFrame:
        # Link each signup to the first one with the same identifier to avoid generating all pairs.
        keyed_signups = signups.select(
            col("signup_id").alias("src"), identifier.alias("held")
        ).dropna()
        first_signups = aggregate_by_key(
            keyed_signups, ["held"], F.min("src").alias("dst"), count("*").alias("n")
        )
        return keyed_signups.join(first_signups.filter("n > 1"), "held").select(
            "src", "dst"
        )

    edges = union_all([build_edges(col("passenger_id")), build_edges(matchable_tax_id)])
    components = connected_components(
        signups.select(col("signup_id").alias("node")), edges
    )
    return components.toDF("signup_id", "group_id", "group_size")
