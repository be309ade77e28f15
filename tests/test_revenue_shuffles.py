"""Test that revenue loads shuffle narrow ticket rows and derive fact keys only on write."""

import pytest

from starmart.plans.warehouse import revenue
from tests.support import assert_matches_sql, ids, rows, get_shuffled_columns


@pytest.fixture
def large_joins(configure):
    """Disable automatic broadcast joins so that small tables are planned like large ones."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def count_shuffles(writes, *columns):
    return sum(
        set(columns) <= shuffled for write in writes for shuffled in write.shuffles
    )


def test_loaded_revenue_resolves_dates_without_shuffle(spark, sales_dir, large_joins):
    revenue_df = revenue.load_fact_revenue(spark, sales_dir)
    assert get_shuffled_columns(revenue_df) == []
    assert_matches_sql(revenue_df, revenue.load_fact_revenue, sales_dir)
