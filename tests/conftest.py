import os
from pathlib import Path
from threading import Lock
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from starmart.runtime.session import create_session
from tests import awkward
from tests.support import ids, make_records, get_shuffled_columns, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any code that shifts wall-clock times.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test."""
    originals = {}

    def set_conf(settings):
        for name, value in settings.items():
            originals.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in originals.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing, so small tables span several partitions like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def writes(monkeypatch):
    """Record each Parquet write's `columns`, `shuffles` and advisory partition size (`task_bytes`)."""
    calls = []
    lock = Lock()
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        df = writer._df
        advisory_size = df.sparkSession.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        with lock:
            shuffles = get_shuffled_columns(df)
        calls.append(
            SimpleNamespace(
                columns=df.columns, shuffles=shuffles, task_bytes=advisory_size
            )
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return calls


def get_sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def make_source(tmp_path_factory):
    """Return a factory that writes the given tables to a new directory, leaving the others empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def sales_dir(make_source):
    """One passenger on two trips; the second ticket is recorded over a year late."""
    return make_source(
        vehicle=[{"vehicle_id": 1}],
        employee=[{"employee_id": 1, "is_driver": True}],
        passenger=[{"passenger_id": 1}],
        address=[{"address_id": 1}],
        trip=[{"trip_id": 1}, {"trip_id": 2}],
        ticket=[
            {"trip_id": 1, "paid_at": "2024-03-01 08:00"},
            {"trip_id": 2, "paid_at": "2024-03-01 08:10", "recorded_on": "2025-12-05"},
        ],
    )


@pytest.fixture
def odd_sales_dir(make_source):
    """Tickets with nulls, duplicates and a key conflict, plus a duplicated trip."""
    return make_source(
        passenger=ids("passenger_id", 1),
        address=ids("address_id", 1),
        trip=make_records(
            "trip_id fare origin_id",
            (1, "1.00", 1),
            (2, "2.00", 1),
            (2, "2.00", 1),
            (3, "3.00", None),
            (4, "4.00", 1),
            (5, "5.00", 1),
            (None, "6.00", 1),
        ),
        ticket=make_records(
            "passenger_id trip_id paid_at recorded_on",
            *2 * [(1, 2, "2024-03-01 08:00", "2024-03-01")],
            (1, 1, "2024-03-01 08:00", "2025-02-01"),
            *2 * [(1, 4, "2025-02-01 08:00", "2025-02-01")],
            (1, 5, None, "2025-02-01"),
            (1, 3, "2024-03-01 09:00", "2024-03-01"),
            (1, None, "2025-02-01 09:00", "2025-02-01"),
            (None, 1, "2025-02-01 10:00", "2025-02-01"),
        ),
    )
