"""Extracts one row per event card from stored HTML pages."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.functions.dates import parse_portuguese_date
from starmart.functions.text import split_place
from starmart.operators.constraints import any_null
from starmart.runtime.session import repartition_evenly
from starmart.schema.table import ID, REASON_FIELD, TEXT, Field, TableSpec
from starmart.sources import card_parser
from starmart.sources.card_parser import FIELD_SELECTORS, parse_cards

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(card_parser)

_RAW_COLUMNS = [f"raw_{field}" for field in FIELD_SELECTORS]

# Maximum number of cards that a Python worker buffers before emitting an Arrow batch.
CARDS_PER_BATCH = 2_000

REJECTED_CARD = TableSpec(
    "event_card",
    primary_key=("page_id", "card_no"),
    fields=(
        Field("page_id", ID),
        Field("card_no", "int"),
        *(Field(column, TEXT, required=False) for column in _RAW_COLUMNS),
        REASON_FIELD,
    ),
)


def extract_cards(pages_df: DataFrame) -> DataFrame:
    """Return one row per card, with its raw fields, the five feed columns and a rejection `reason`.

    `card_no` is the 1-based position in the page. `reason` is null for a valid card, otherwise the
    first of `missing_element`, `bad_date` and `bad_place` that applies. Only the HTML parsing runs
    in Python.
    """
    card_type = pa.struct([(field, pa.string()) for field in FIELD_SELECTORS])
    schema = pa.schema(
        [("page_id", pa.int64()), ("card_no", pa.int32()), ("card", card_type)]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of cards, decoding one page at a time regardless of input batch size."""
        records = (
            {"page_id": page_id.as_py(), "card_no": card_no, "card": card}
            for batch in batches
            for page_id, html in zip(*batch.columns)
            for card_no, card in enumerate(parse_cards(html.as_py()), start=1)
        )
        while chunk := list(islice(records, CARDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    html_df = pages_df.where(col("html").isNotNull()).select(
        col("page_id").cast(ID), "html"
    )
    # Parsing needs no shuffle, so repartition only if too few input files would leave cores idle.
    if (
        len(pages_df.inputFiles())
        < pages_df.sparkSession.sparkContext.defaultParallelism
    ):
        html_df = repartition_evenly(html_df)
    cards_df = html_df.mapInArrow(parse_batches, from_arrow_schema(schema)).select(
        "page_id",
        "card_no",
        *(
            col("card")[field].alias(column)
            for field, column in zip(FIELD_SELECTORS, _RAW_COLUMNS)
        ),
        parse_portuguese_date("card.date").alias("event_date"),
        split_place("card.place").alias("place"),
    )
    reason = (
        when(any_null(_RAW_COLUMNS), "missing_element")
        .when(col("event_date").isNull(), "bad_date")
        .when(col("place").isNull(), "bad_place")
    )
    return cards_df.select(
        "page_id",
        "card_no",
        *_RAW_COLUMNS,
        "event_date",
        col("raw_name").alias("event_name"),
        "place.city",
        "place.state",
        col("raw_category").alias("category"),
        reason.alias("reason"),
    )
