from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, explode, lit

from starmart.functions import dates, text
from starmart.functions.draws import KeyedRandom
from starmart.functions.money import to_money
from starmart.schema.table import TIMESTAMP


def apply_column_function(spark, function, values, input_type="string"):
    column = explode(array(*(lit(value).cast(input_type) for value in values)))
    input_df = spark.range(1, numPartitions=1).select(column.alias("value"))
    return [row[0] for row in input_df.select(function("value")).collect()]


TEXT_CASES = {
    dates.parse_iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024-02-09\n": None,
        "2024-02-09 10:00": None,
        "0000-01-01": None,
        "": None,
    },
    dates.parse_portuguese_date: {
        "05 fev 25": date(2025, 2, 5),
        "1 DEZ 68": date(2068, 12, 1),
        "01 jan 69": date(1969, 1, 1),
        "9 \u00a0Set\t00": date(2000, 9, 9),
        "31 fev 25": None,
        "0 fev 25": None,
        "05 feb 25": None,
        "05 fev 2025": None,
        "5fev25": None,
        "": None,
    },
    dates.short_time_of_day: {
        "10:00:00.000000": "10:00:00",
        "00:00:10.500000": "00:00:10.5",
        "23:59:59.000001": "23:59:59.000001",
    },
    text.split_place: {
        "Palmas / TO": ("Palmas", "TO"),
        "São Luís\u00a0/\n": ("São Luís", ""),
        "Palmas": None,
        "A/B/C": None,
    },
    text.strip_text: {"\u00a0\t a  b \n": "a  b", " ": ""},
    text.normalize_plate: {"QWE-1R23": "QWE1R23", "qwe1r23/sp": "qwe1r23"},
    text.normalize_tax_id: {"000.111.222-33": "00011122233", "1 2 ": "1 2 "},
    text.stored_length: {"🎉é  ": 2, " a\t": 3},
    text.fold: {" SÃO Luís ": "sao luis", "sa\u0303o": "sao", "Ørsta\t": "ørsta\t"},
    text.words: {"21ª Festa da FESTA, né?": ["ª", "festa", "da", "né"]},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    cases = {**TEXT_CASES[function], None: None}
    assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_weekdays_start_on_sunday(spark):
    week = [f"2024-03-{day:02d}" for day in range(3, 10)]
    assert apply_column_function(spark, dates.day_of_week, week, "date") == list(
        range(7)
    )
    assert apply_column_function(spark, dates.weekday_name, week, "date") == list(
        dates.WEEKDAY_NAMES
    )


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    def apply_in_dst_gap(function):
        return apply_column_function(
            spark, function, ["2024-03-10 02:30:00.5"], TIMESTAMP
        )[0]

    assert apply_in_dst_gap(dates.time_of_day) == "02:30:00.500000"
    assert str(apply_in_dst_gap(dates.hour_of)) == "2024-03-10 02:00:00"
    assert apply_in_dst_gap(
        lambda c: dates.seconds_between(dates.hour_of(c), c)
    ) == Decimal("1800.5")


def test_to_money_rounds_half_away_from_zero(spark):
    rounded = apply_column_function(
        spark, to_money, [1.005, 0.285, -0.125, 1e-9, None], "double"
    )
    assert rounded == [Decimal("1.01"), Decimal("0.29"), Decimal("-0.13"), 0, None]


@pytest.mark.parametrize("value", [float("nan"), float("inf"), 1e18])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_money_raises_on_non_finite_or_overflowing_values(
    spark, configure, value, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="not an amount of money"):
        apply_column_function(spark, to_money, [value], "double")


def test_zero_weight_bucket_is_never_sampled(spark):
    buckets = spark.range(2000).select(
        KeyedRandom(1, "id").weighted_bucket("b", [0, 3, 0, 1, 0])
    )
    assert {row[0] for row in buckets.distinct().collect()} == {2, 4}
    with pytest.raises(ValueError):
        KeyedRandom(1, "id").weighted_bucket("b", [2, -1])
