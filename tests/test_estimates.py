from bisect import bisect_left, bisect_right

import pytest

from starmart.plans.reports.estimates import (
    QUANTILES,
    approx_distinct_riders,
    approx_lead_time_quantiles,
)
from tests.support import query_rows, rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


RIDES_SQL = """(SELECT DISTINCT * FROM ticket) JOIN trip USING (trip_id)
           JOIN address ON address_id = destination_id"""


def test_approx_distinct_riders_is_within_three_percent(spark, folder):
    periods_sql = (
        "unnest([strftime(paid_at, '%Y-%m'), strftime(paid_at, '%Y'), 'total'])"
    )
    exact = query_rows(
        folder,
        f"""SELECT state, period, count(DISTINCT passenger_id)
            FROM (SELECT *, {periods_sql} AS period FROM {RIDES_SQL}) GROUP BY ALL""",
    )
    estimated = {row[:2]: row[2] for row in rows(approx_distinct_riders(spark, folder))}
    assert estimated == pytest.approx({row[:2]: row[2] for row in exact}, rel=0.03)


def test_lead_time_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    lead_time_sql = "(epoch_us(starts_at) - epoch_us(paid_at)) / 1e6"
    exact = dict(
        query_rows(
            folder, f"SELECT state, list({lead_time_sql}) FROM {RIDES_SQL} GROUP BY 1"
        )
    )
    result = approx_lead_time_quantiles(spark, folder).collect()
    assert {row.state: row.n_tickets for row in result} == {
        s: len(v) for s, v in exact.items()
    }
    for row in result:
        values = sorted(exact[row.state])
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) - 0.002
                <= quantile
                <= upper_rank / len(values) + 0.002
            )
