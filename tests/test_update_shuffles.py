"""Test that an update's shuffle size scales with potential key conflicts, not affected months."""

from datetime import date

import pytest

from starmart.operators import constraints
from starmart.plans.warehouse import revenue
from starmart.schema.star import FACT_REVENUE
from tests.support import ids, rows


@pytest.mark.parametrize("max_words", [1, 1000])
def test_key_conflict_filter_is_built_from_smaller_side_per_day(
    spark, monkeypatch, max_words
):
    def make_facts(*passengers_by_day):
        keys = [
            (day, n, "08:00:00.000000")
            for day, passenger_ids in enumerate(passengers_by_day)
            for n in passenger_ids
        ]
        return spark.createDataFrame(
            [*keys, (None, 1, "")], list(FACT_REVENUE.primary_key)
        )

    filter_sizes = []
    original_prefilter = constraints.probably_among

    def prefilter_spy(df, keys_df, n_keys):
        filter_sizes.append(keys_df.count())
        return original_prefilter(df, keys_df, n_keys)

    monkeypatch.setattr("starmart.operators.keys.MAX_FILTER_WORDS", max_words)
    monkeypatch.setattr(constraints, "probably_among", prefilter_spy)
    new_df = make_facts(range(500), [7, 7, 900], [1, 2], range(500), [])
    stored_df = make_facts([3, 900], range(500), [2, 3], [], range(500))
    with pytest.raises(
        constraints.ConstraintViolation, match=r"already stored .* \(4 rows\)"
    ):
        constraints.raise_on_violations(
            constraints.find_key_conflicts(FACT_REVENUE, new_df, stored_df)
        )
    assert filter_sizes == [7, 7]
