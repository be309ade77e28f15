import csv
import random
from datetime import date

import pytest

from starmart.plans.events.feed import clean_event_feed
from starmart.runtime.paths import SharedPath
from starmart.sources.feed import FEED_COLUMNS, read_feed, read_feed_lines
from tests.support import make_records, rows, read_visible_files

SCHEMA = "id long, text string"


@pytest.fixture
def folder(spark, tmp_path):
    return SharedPath(spark, str(tmp_path / "out"))


def write_feed_file(spark, tmp_path, content):
    (tmp_path / "feed.csv").write_bytes(content.encode())
    return SharedPath(spark, str(tmp_path / "feed.csv"))


def test_reads_externally_generated_feed(spark, tmp_path):
    lines = [
        "date,event,city,state,category",
        '2025-02-05,"A, b",Palmas,NA,',
        "2024-01-01,C,Olinda,PE,x",
    ]
    feed_path = write_feed_file(
        spark, tmp_path, "".join(f"{line}\r\n" for line in lines)
    )
    assert rows(read_feed(feed_path))[1] == (
        date(2025, 2, 5),
        "A, b",
        "Palmas",
        "NA",
        None,
    )
    assert rows(read_feed_lines(feed_path), "line_no", "event_name") == [
        (1, "A, b"),
        (2, "C"),
    ]


@pytest.mark.parametrize(
    "content",
    [
        "date,event,city,state,category\n05/02/2025,A,Palmas,TO,x\n",
        "date,event,city,state,category\n2025-02-30,A,Palmas,TO,x\n",
        "date,event,city,state,category\n2025-02-05,A,Palmas\n",
        "date,event,city,state,category\n2025-02-05,A,b,Palmas,TO,x\n",
        "date,city,event,state,category\n2025-02-05,Palmas,A,TO,x\n",
    ],
)
def test_malformed_feed_fails_the_job(spark, tmp_path, content):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_feed(write_feed_file(spark, tmp_path, content)).collect()


def test_clean_event_feed_writes_sorted_output_and_is_idempotent(
    spark, small_dir, make_source, folder, many_partitions
):
    cleaned = rows(clean_event_feed(spark, small_dir, folder.uri))
    stored = []
    for path in sorted(read_visible_files(folder.uri)):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert header == ["date", "event", "city", "state", "category"]
        stored += map(tuple, lines)
    assert [row[1:] for row in cleaned] == stored == sorted(set(stored), reverse=True)

    cleaned_source = make_source(
        event_feed=make_records(" ".join(["line_no", *FEED_COLUMNS]), *cleaned)
    )
    assert rows(clean_event_feed(spark, cleaned_source, folder.uri)) == cleaned
