"""Test streaming jobs with late data, duplicates across deliveries and mid-batch failures."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.warehouse.revenue import REJECTED_TICKET
from starmart.runtime.paths import SharedPath
from starmart.schema.raw import (
    EVENT_PAGE,
    MAINTENANCE,
    PAYROLL,
    TICKET,
    TRIP_SUGGESTION,
)
from starmart.sources.cards import REJECTED_CARD
from starmart.sources.store import Store
from starmart.streaming.conversions import stream_suggestion_conversions
from starmart.streaming.facts import stream_fact_expense, stream_fact_revenue
from starmart.streaming.inbox import MIN_BACKFILL_DELIVERIES
from starmart.streaming.pages import stream_event_pages
from starmart.streaming.tickets import (
    stream_hourly_sales,
    stream_purchase_sessions,
    stream_ticket_ingest,
)
from tests.support import (
    assert_matches_sql,
    card,
    read_table,
    make_records,
    rows,
    texts,
    read_visible_files,
    write_table,
)


class StreamingJobHarness:
    """Run streaming jobs against a shared inbox and store, restarting the job on each run."""

    def __init__(self, spark, source_dir, base_dir: Path, monkeypatch):
        self.spark = spark
        self.source_dir = source_dir
        self.monkeypatch = monkeypatch
        self.inbox = base_dir / "inbox"
        self.store = base_dir / "store"
        self.n_deliveries = 0

    def deliver(self, tables):
        self.n_deliveries += 1
        for spec, records in tables.items():
            write_table(
                self.inbox / str(self.n_deliveries) / spec.name / "0.parquet",
                spec,
                records,
            )

    def run(self, job, **options):
        return job(self.spark, self.source_dir, self.store, self.inbox, **options)

    @property
    def n_batches(self):
        return len(list(self.store.glob("_streams/*/checkpoint/commits/[0-9]*")))

    def crash(self, job, after_publishing):
        """Run the job and fail it right after it publishes a path containing `after_publishing`."""
        original_move_to = SharedPath.move_to

        def move_and_fail(path, target):
            original_move_to(path, target)
            if after_publishing in target.uri:
                raise OSError("simulated power cut")

        with self.monkeypatch.context() as patch:
            patch.setattr(SharedPath, "move_to", move_and_fail)
            with pytest.raises(StreamingQueryException, match="simulated power cut"):
                self.run(job)


@pytest.fixture
def site(spark, awkward_dir, tmp_path, monkeypatch):
    return StreamingJobHarness(spark, awkward_dir, tmp_path, monkeypatch)


@pytest.mark.parametrize(
    ("job", "crash_points"),
    [
        (stream_ticket_ingest, ["ticket/load="]),
        (stream_hourly_sales, ["_superseded", "ticket/load="]),
        (stream_purchase_sessions, ["purchase_session/load=", "ticket/load="]),
        (
            stream_suggestion_conversions,
            ["suggestion_conversion/load=", "ticket/load="],
        ),
    ],
    ids=["ingest", "hourly", "sessions", "conversions"],
)
def test_result_is_unaffected_by_arrival_order_duplicates_and_crashes(
    site, awkward_dir, job, crash_points
):
    tickets = read_table(awkward_dir, "ticket")
    suggestions = read_table(awkward_dir, "trip_suggestion")
    random.Random(5).shuffle(tickets)
    site.deliver({TICKET: tickets[:500], TRIP_SUGGESTION: suggestions[::2]})
    site.run(job)
    site.deliver({TICKET: tickets[300:], TRIP_SUGGESTION: suggestions[1::2]})
    for crash_point in crash_points:
        site.crash(job, after_publishing=crash_point)
    assert_matches_sql(site.run(job), job, awkward_dir)


@pytest.mark.parametrize(
    ("job", "specs", "fact"),
    [
        (stream_fact_revenue, [TICKET], "fact_revenue"),
        (stream_fact_expense, [MAINTENANCE, PAYROLL], "fact_expense"),
    ],
    ids=["revenue", "expense"],
)
def test_fact_streams_recover_from_crash_and_are_append_only(
    site, awkward_dir, job, specs, fact
):
    tables = {spec: read_table(awkward_dir, spec.name) for spec in specs}

    def filter_by_year(year):
        return {
            spec: [row for row in records if row["recorded_on"].year == year]
            for spec, records in tables.items()
        }

    site.deliver(filter_by_year(2024))
    site.run(job)
    files_before = read_visible_files(site.store / fact)
    site.deliver(filter_by_year(2025))
    site.crash(job, after_publishing=f"{fact}/load=")
    assert_matches_sql(site.run(job), job, awkward_dir)
    assert (
        files_before
        and files_before.items() <= read_visible_files(site.store / fact).items()
    )
    if job is stream_fact_revenue:
        rejected = rows(Store.at(site.spark, site.store).quarantine[REJECTED_TICKET])
        assert rejected and len(rejected) == len(set(rejected))


def test_late_ticket_merges_sessions_across_month_boundary(spark, site):
    assert rows(site.run(stream_purchase_sessions)) == []
    tickets = make_records(
        "trip_id paid_at", (1, "2024-01-31 23:20"), (2, "2024-02-01 00:20")
    )
    site.deliver({TICKET: tickets})
    assert len(rows(site.run(stream_purchase_sessions))) == 2
    site.deliver({TICKET: make_records("trip_id paid_at", (3, "2024-01-31 23:50"))})
    site.run(stream_purchase_sessions)
    assert texts(Store.at(spark, site.store).read("purchase_session")) == [
        "1 | 2024-01-31 23:20:00 | 2024-02-01 00:20:00 | 3"
    ]


def test_one_late_ticket_appends_two_rows_and_many_trigger_compaction(spark, site):
    def ingest_tickets(trip_id, n_passengers):
        tickets = [{"passenger_id": n, "trip_id": trip_id} for n in range(n_passengers)]
        site.deliver({TICKET: tickets})
        assert site.run(stream_purchase_sessions).count() == 3000
        return read_visible_files(table_dir), spark.read.parquet(str(table_dir)).count()

    table_dir = site.store / "purchase_session"
    files_before, _ = ingest_tickets(1, 3000)
    files_after, n_stored = ingest_tickets(2, 1)
    assert files_before.items() <= files_after.items() and n_stored == 3002
    assert ingest_tickets(3, 3000)[1] == 3000


def test_pending_deliveries_are_batched_whole_within_byte_limit(site):
    for trip_id in range(5):
        site.deliver({TICKET: [{"trip_id": trip_id}]})
    (site.inbox / "5").rename(site.inbox / "odd, {name} [5]")
    file_size = (site.inbox / "1" / "ticket" / "0.parquet").stat().st_size
    assert site.run(stream_ticket_ingest, batch_bytes=int(2.5 * file_size)).count() == 5
    assert site.n_batches == 3


def test_backfill_batches_by_history_size_and_removes_staged_files(site, awkward_dir):
    site.inbox, file_size = None, (Path(awkward_dir) / "ticket.parquet").stat().st_size
    result_df = site.run(stream_ticket_ingest, batch_bytes=file_size // 5 + 1)
    assert_matches_sql(result_df, stream_ticket_ingest, awkward_dir)
    assert site.n_batches == 5 and not list(site.store.glob("_streams/*/history/*"))


def test_backfill_resumes_after_crash(site, awkward_dir):
    site.inbox = None
    site.crash(stream_hourly_sales, after_publishing="_superseded")
    assert_matches_sql(site.run(stream_hourly_sales), stream_hourly_sales, awkward_dir)
    assert site.n_batches == MIN_BACKFILL_DELIVERIES


def test_sales_are_counted_exactly_once_after_checkpoint_loss(site, awkward_dir):
    tickets = read_table(awkward_dir, "ticket")
    site.deliver({TICKET: tickets[:400]})
    site.run(stream_hourly_sales)
    checkpoint_dir = site.store / "_streams" / "hourly_sales" / "checkpoint"
    checkpoint_dir.rename(checkpoint_dir.with_name("mislaid"))
    site.deliver({TICKET: tickets[400:]})
    assert_matches_sql(site.run(stream_hourly_sales), stream_hourly_sales, awkward_dir)


def test_pages_are_counted_once_despite_duplicates_and_crash(spark, site):
    page = (8, card() + card() + card(place="Palmas"))
    site.deliver({EVENT_PAGE: make_records("page_id html", page, page)})
    site.run(stream_event_pages)
    site.deliver(
        {
            EVENT_PAGE: make_records(
                "page_id html", page, (3, card() + card(name="Auto"))
            )
        }
    )
    site.crash(stream_event_pages, after_publishing="listed_event/load=")
    events = rows(
        site.run(stream_event_pages), "event_name", "n_cards", "first_page_id"
    )
    assert events == [("Auto", 1, 3), ("Feira", 3, 3)]
    quarantine = Store.at(spark, site.store).quarantine
    assert rows(quarantine[REJECTED_CARD], "page_id", "card_no") == [(8, 3)]
