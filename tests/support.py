"""Test helpers for building small input tables and comparing results."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type

from starmart.crosscheck import get_reference_sql
from starmart.plans.warehouse.revenue import REJECTED_TICKET
from starmart.schema import raw
from starmart.schema.star import FACT_REVENUE
from starmart.schema.table import DATE, ID, MONEY, TEXT, TIMESTAMP
from starmart.sources.card_parser import CARD_CLASSES

INPUT_TABLES = (
    raw.VEHICLE,
    raw.EMPLOYEE,
    raw.PASSENGER,
    raw.ADDRESS,
    raw.MAINTENANCE,
    raw.PAYROLL,
    raw.TRIP,
    raw.TICKET,
    raw.TRIP_SUGGESTION,
    raw.PASSENGER_SIGNUP,
    raw.EVENT_FEED,
    raw.EVENT_PAGE,
)

# Column type -> (Arrow type, string parser, default value for omitted columns).
COLUMN_TYPES = {
    ID: (pa.int64(), int, 1),
    "int": (pa.int32(), int, 1),
    TEXT: (pa.string(), str, "x"),
    "double": (pa.float64(), float, 1.0),
    "boolean": (pa.bool_(), bool, False),
    MONEY: (pa.decimal128(20, 2), Decimal, "1.00"),
    DATE: (pa.date32(), date.fromisoformat, "2024-03-02"),
    TIMESTAMP: (pa.timestamp("us"), datetime.fromisoformat, "2024-03-02 08:00"),
}


def make_records(columns, *values):
    """Build a list of dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def ids(column, *values):
    return [{column: value} for value in values]


def write_table(path, spec, records):
    columns = {}
    for field in spec.fields:
        arrow_type, parse, default = COLUMN_TYPES[field.type]
        values = (row.get(field.name, default) for row in records)
        parsed = [parse(value) if isinstance(value, str) else value for value in values]
        columns[field.name] = pa.array(parsed, arrow_type)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder, **tables):
    for spec in INPUT_TABLES:
        write_table(folder / f"{spec.name}.parquet", spec, tables.pop(spec.name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def read_table(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def _to_tuples(table):
    def round_if_float(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    columns = (
        [round_if_float(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*columns))


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        _to_tuples(table), key=lambda row: [(value is not None, value) for value in row]
    )


def texts(df, *columns):
    """Collect a DataFrame as sorted, pipe-delimited strings to keep expected values short."""
    return [" | ".join(map(str, row)) for row in rows(df, *columns)]


def query(folder, sql):
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.sql(
                f"CREATE VIEW {spec.name} AS FROM '{folder}/{spec.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def query_rows(folder, sql):
    return _to_tuples(query(folder, sql))


def assert_matches_sql(result, job, folder):
    expected = query(folder, get_reference_sql(job))
    fields = expected.schema
    assert result.dtypes == [
        (f.name, from_arrow_type(f.type, True).simpleString()) for f in fields
    ]
    assert Counter(_to_tuples(result.toArrow())) == Counter(_to_tuples(expected))


def assert_odd_sales_loaded(warehouse):
    """Check the revenue and quarantined tickets after loading `odd_sales_dir` in recording order."""
    assert texts(warehouse[FACT_REVENUE], "passenger_id", "amount") == [
        "1 | 2.00",
        "1 | 4.00",
    ]
    assert rows(
        warehouse.quarantine[REJECTED_TICKET], "passenger_id", "trip_id", "reason"
    ) == [
        (None, 1, "unknown_passenger"),
        (1, None, "unknown_trip"),
        (1, 3, "unknown_address"),
    ]


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle in the physical plan of `df`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def with_read_counter(df, accumulator):
    """Wrap `df` so that every row read from it increments `accumulator`."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def read_visible_files(folder):
    """Map each part file under `folder` to its contents, skipping underscore-prefixed paths."""
    return {
        path: path.read_bytes()
        for path in Path(folder).rglob("part-*")
        if not any(part.startswith("_") for part in path.relative_to(folder).parts)
    }


def card(day="05 fev 25", name="Feira", place="Palmas / TO", category="Cultura"):
    """Build the HTML for a synthetic event card, omitting the element of any `None` field."""
    elements = (
        ('<span class="final">{}</span>', day),
        ('<div class="evento"><h3><span class="nome">{}</span></h3></div>', name),
        ('<span class="localizacao mt"><i></i>{}</span>', place),
        ('<div class="categoria">{}</div>', category),
    )
    body = "".join(
        template.format(text) for template, text in elements if text is not None
    )
    return f'<div class="{" ".join(CARD_CLASSES)}"><img src="a.png">{body}</div>'
