"""Test the operators against brute-force references, on data spanning many partitions."""

import random
import string
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, last, lit, rank, when

from starmart.operators.claims import _decide, find_rejected_claimants
from starmart.operators.graph import shortest_paths, connected_components, page_rank
from starmart.operators.intervals import (
    flag_followed_by_event,
    merge_sessions,
    find_overlapping_pairs,
)
from starmart.operators.keys import first_per_key, next_id
from starmart.operators.ordering import (
    preceding_sum,
    last_preceding_value,
    asof_join_forward,
    with_running_columns,
    add_row_numbers,
    rank_descending,
)
from starmart.operators.similarity import generate_candidate_pairs, find_similar_pairs
from tests import brute_force
from tests.support import rows

pytestmark = pytest.mark.usefixtures("many_partitions")

MIDNIGHT = datetime(2024, 3, 10)


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def frame(spark):
    def create_df(schema, values):
        names = [column.split()[0] for column in schema.split(", ")]
        table = pa.table(
            {name: [row[n] for row in values] for n, name in enumerate(names)}
        )
        return spark.createDataFrame(table, schema)

    return create_df


@pytest.fixture
def skewed(frame, rng):
    """Build a skewed DataFrame: group 5 has over half the rows, so it spans several partitions."""
    values = [
        (
            rng.choice([5, rng.randrange(10)]),
            n,
            rng.choice([None, None, rng.randrange(-5, 30)]),
        )
        for n in rng.sample(range(10_000), 600)
    ]
    return frame("g long, n long, v long", values)


def test_first_per_key_keeps_all_columns_of_the_first_row(frame):
    values = [(1, 2, 1, "x"), (1, 1, 2, None), (2, 3, 3, "")]
    df = frame("k long, a long, b long, v string", values)
    for order_by in (["a"], ["a", "b"]):
        assert rows(first_per_key(df, ["k"], order_by)) == [
            (1, 1, 2, None),
            (2, 3, 3, ""),
        ]


def test_next_id_of_empty_table_is_one(spark):
    next_ids = spark.range(1).select(
        next_id(spark.range(0), "id"), next_id(spark.range(8), "id")
    )
    assert tuple(next_ids.first()) == (1, 8)


def test_row_numbers_are_consecutive_regardless_of_partitioning(skewed):
    expected = [
        (row[1], row_number)
        for row_number, row in enumerate(rows(skewed)[::-1], start=10)
    ]
    for df in (skewed.coalesce(1), skewed.repartition(13)):
        numbered_df = add_row_numbers(df, [desc("g"), desc("n")], "number", start=10)
        assert rows(numbered_df, "n", "number") == sorted(expected)


@pytest.mark.parametrize("group", [["g"], []])
def test_running_columns_match_window_functions(skewed, group):
    window = (
        Window.partitionBy(*group)
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_col = when(col("n") % 150 == 0, col("n"))
    expected = skewed.select(
        "*",
        coalesce(F.sum("v").over(window), lit(0)),
        last(sparse_col, True).over(window),
    )
    actual = with_running_columns(
        skewed,
        group,
        ["n"],
        total=preceding_sum("v"),
        last=last_preceding_value(sparse_col),
    )
    assert rows(actual) == rows(expected)


def test_rank_descending_gives_ties_the_same_rank(skewed):
    df = skewed.fillna(0)
    expected = df.select("*", rank().over(Window.partitionBy("g").orderBy(desc("v"))))
    assert rows(rank_descending(df, ["g"], "v", "rank")) == rows(expected)


def test_asof_join_forward_matches_first_strictly_later_row(frame, rng):
    left = [(rng.choice([1, 1, 2, 3]), rng.randrange(100), n) for n in range(300)]
    right = sorted({(rng.choice([1, 2]), rng.randrange(90)) for _ in range(12)})
    input_dfs = frame("k long, at long, n long", left), frame("k long, at long", right)
    joined_df = asof_join_forward(*input_dfs, ["k"], ["at"], "next")
    assert rows(joined_df, "n", "next.at") == [
        (n, min((t for key, t in right if key == k and t > at), default=None))
        for k, at, n in left
    ]


def test_find_overlapping_pairs_handles_widely_varying_durations(frame, rng):
    durations = [
        timedelta(microseconds=1),
        *(timedelta(minutes=m) for m in (10, 10, 20, 600)),
    ]
    starts = [MIDNIGHT + timedelta(minutes=10 * rng.randrange(400)) for _ in range(200)]
    intervals = [
        (n % 2, n, start, start + rng.choice(durations))
        for n, start in enumerate(starts)
    ]
    intervals.append((0, 500, datetime(1900, 1, 1), datetime(2200, 1, 1)))
    overlaps = (
        (a[0], a[1], b[1], (min(a[3], b[3]) - max(a[2], b[2])).total_seconds())
        for a, b in combinations(intervals, 2)
        if a[0] == b[0]
    )
    df = frame("k long, id long, start timestamp_ntz, end timestamp_ntz", intervals)
    pairs_df = find_overlapping_pairs(df, ["k"]).selectExpr(
        "k", "id_a", "id_b", "1d * shared_seconds"
    )
    assert rows(pairs_df) == sorted(pair for pair in overlaps if pair[3] > 0)


def test_flag_followed_by_event_uses_inclusive_bounds(frame):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    event_ts = MIDNIGHT + timedelta(minutes=150)
    timestamps = [
        event_ts - hour - microsecond,
        event_ts - hour,
        event_ts - microsecond,
        event_ts,
        event_ts + microsecond,
    ]
    schema = "k long, at timestamp_ntz"
    df = frame(schema, [*((1, ts) for ts in timestamps), (2, event_ts)])
    flagged_df = flag_followed_by_event(
        df, frame(schema, [(1, event_ts)]), ["k"], hour, "followed"
    )
    assert [row[2] for row in rows(flagged_df)] == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_merge_sessions_merges_nested_and_within_gap_intervals(frame):
    def make_sessions(*spans):
        minute = timedelta(minutes=1)
        return [
            (1, MIDNIGHT + start * minute, MIDNIGHT + end * minute, n)
            for start, end, n in spans
        ]

    df = frame(
        "k long, first timestamp_ntz, last timestamp_ntz, n long",
        make_sessions(
            (0, 500, 20), (100, 100, 1), (530, 530, 1), (560, 600, 3), (631, 631, 1)
        ),
    )
    merged_df = merge_sessions(df, ["k"], timedelta(minutes=30))
    assert rows(merged_df) == make_sessions((0, 600, 25), (631, 631, 1))


def assert_rejections_match_brute_force(frame, candidates, stored=(), **options):
    claims = {}
    for claimant, a, b in candidates:
        claimed_keys = [key for key in (("a", a), ("b", b)) if key[1] is not None]
        claims.setdefault(claimant, []).extend(claimed_keys)
    existing_keys = [key for a, b in stored for key in (("a", a), ("b", b))]
    rejected_df = find_rejected_claimants(
        frame("id long, a long, b string", candidates),
        frame("a long, b string", stored),
        "id",
        ["a", "b"],
        **options,
    )
    assert [row[0] for row in rows(rejected_df)] == brute_force.find_key_conflicts(
        claims, existing_keys
    )


def test_rejected_claimant_does_not_block_later_claimants(frame):
    candidates = [
        (1, 1, "A"),
        (2, 2, "A"),
        (3, 2, "B"),
        (4, 9, "C"),
        (5, None, "C"),
        (6, None, "2"),
    ]
    assert_rejections_match_brute_force(frame, candidates, stored=[(9, "Z")])


def test_resolves_conflict_chain_exceeding_claims_per_task(frame):
    chain = [(n, (n + 1) // 2, str(n // 2)) for n in range(3000)]
    assert_rejections_match_brute_force(frame, chain, claims_per_task=2000)


def test_long_conflict_chains_scale_linearly_and_resolve_in_parallel(
    frame, monkeypatch
):
    rows_per_pass, original_decide = [], _decide

    def decide_spy(pending, is_cut):
        rows_per_pass.append(pending.count())
        return original_decide(pending, is_cut)

    def count_rows_and_passes(length, n_chains):
        rows_per_pass.clear()
        links = ((n, chain) for n in range(length) for chain in range(n_chains))
        chains = [
            (10 * n + c, 10 * ((n + 1) // 2) + c, f"{n // 2} {c}") for n, c in links
        ]
        assert_rejections_match_brute_force(frame, chains, claims_per_task=102)
        return sum(rows_per_pass), len(rows_per_pass)

    monkeypatch.setattr("starmart.operators.claims._decide", decide_spy)
    (base_rows, base_passes), (scaled_rows, scaled_passes) = count_rows_and_passes(
        150, 1
    ), count_rows_and_passes(300, 2)
    assert scaled_rows < 5 * base_rows and scaled_passes <= 2 * base_passes + 1


def test_resolves_skewed_claimants_and_hot_keys(frame, rng):
    candidates = [
        (rng.randrange(150), rng.randrange(400), str(rng.randrange(900)))
        for _ in range(250)
    ]
    candidates += [
        (claimant, n, None) for claimant in (200, 201) for n in range(1000, 1150)
    ]
    candidates += [(n, None, "hot") for n in range(150, 300, 3)] + [(400, 1149, "late")]
    assert_rejections_match_brute_force(frame, candidates, claims_per_task=100)


def test_connected_components_handles_long_chain_star_and_isolated_nodes(frame, rng):
    edges = [
        *pairwise(range(1500)),
        *((2000, n) for n in range(1600, 1900)),
        (1950, 1950),
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(150)]
    nodes = range(-300, 2001)
    actual = connected_components(
        frame("node long", [(node,) for node in nodes]),
        frame("src long, dst long", edges),
    )
    assert rows(actual) == brute_force.components(nodes, edges)


def test_shortest_paths_prefers_fewer_hops_and_handles_zero_cost_cycles(frame, rng):
    edges = [
        (rng.randrange(40), rng.randrange(45), rng.choice([0, 1, 2, 5]))
        for _ in range(160)
    ]
    source_df = frame("node long", [(0,)])
    actual = shortest_paths(source_df, frame("src long, dst long, cost long", edges))
    assert rows(actual) == brute_force.cheapest_paths(0, edges)


def test_shortest_paths_handles_long_chain(frame, rng):
    chain = [*pairwise(range(700)), *pairwise(range(400, -1, -1))]
    edges = [(src, dst, rng.randrange(4)) for src, dst in chain] + [
        (3, 300, 420),
        (650, 100, 0),
    ]
    source_df = frame("node long", [(0,)])
    actual = shortest_paths(source_df, frame("src long, dst long, cost long", edges))
    assert rows(actual) == brute_force.cheapest_paths(0, edges)


def test_page_rank_redistributes_dangling_node_scores(frame):
    weights = {(1, 2): 3, (1, 1): 1, (2, 3): 5, (4, 1): 2}
    nodes = [1, 2, 3, 4, 5]
    edges = frame(
        "src long, dst long, weight long", [(*pair, w) for pair, w in weights.items()]
    )
    scores = page_rank(
        frame("node long", [(node,) for node in nodes]), edges, 0.85, n_steps=3
    )
    assert dict(rows(scores)) == pytest.approx(
        brute_force.page_rank(nodes, weights, n_steps=3)
    )


@pytest.mark.parametrize("crowd", [3, 32])
def test_find_similar_pairs_in_small_and_large_groups(frame, rng, crowd):
    def mutate(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "🎉"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = ["a", "abé", "aaaaaa", "festa🎉da uva", "festa do peão de boiadeiro"]
    texts = [
        (rng.choice([0, 0, 0, 1, rng.randrange(25)]), n, mutate(rng.choice(base_texts)))
        for n in range(400)
    ]
    actual = find_similar_pairs(
        frame("g long, id long, text string", texts), ["g"], crowd
    )
    assert rows(actual) == brute_force.close_pairs(texts)


def test_candidate_pairs_scale_linearly_for_names_with_common_prefix(frame, rng):
    def count_candidate_pairs(n_names):
        suffixes = (
            "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(n_names)
        )
        names = [
            "another name",
            *(f"festival de inverno da serra {suffix}" for suffix in suffixes),
        ]
        members = [(0, n, name) for n, name in enumerate(names)]
        return generate_candidate_pairs(
            frame("group_id long, id long, text string", members)
        ).count()

    assert (
        count_candidate_pairs(4000) < 10 * 4000
        and count_candidate_pairs(16_000) < 10 * 16_000
    )
