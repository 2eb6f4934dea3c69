"""Test the generic operators against brute-force results on skewed data with one hot key."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerfline.operators import joins, ordering
from kerfline.operators.cells import bind_cells
from kerfline.operators.chains import find_roots
from kerfline.operators.clipping import sigma_clip
from kerfline.operators.histograms import (
    VALUES_PER_TASK,
    describe_histogram,
    build_histogram,
)
from kerfline.operators.kmeans import refine_clusters
from kerfline.operators.runs import collapse_runs
from kerfline.operators.timelines import asof_join, count_events_in_intervals
from tests.builders import make_df
from tests.comparison import assert_rows_equal, column

pytestmark = pytest.mark.usefixtures("many_chunks")

KEYS = ["hot"] * 12 + ["a", "z", "", None]
EVENTS_SCHEMA = "key string, time int, id int, state string"


@pytest.fixture
def events() -> list[tuple]:
    rng = random.Random(5)
    return [
        (rng.choice(KEYS), rng.randrange(90), n, rng.choice("rrrrs"))
        for n in range(400)
    ]


@pytest.fixture
def samples() -> dict:
    rng = random.Random(7)
    return {
        "hot": [round(rng.gauss(50, 2), 1) for _ in range(400)] + [90.0, 9_999.0],
        "close": [1e9 + step / 8 for step in range(5)],
        "equal": [0.1] * 30,
        None: [4.0],
    }


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return {key: sorted(group) for key, group in groups.items()}


def counts_of(spark, samples: dict):
    rows = [(key, value) for key, values in samples.items() for value in values]
    return build_histogram(
        make_df(spark, "key string, reading double", rows), ["key"], "reading"
    )


def sample_stddev(values: list[float]) -> float | None:
    return statistics.stdev(values) if len(values) > 1 else None


def max_task_fraction(df) -> float:
    rows_per_task = Counter(
        column(df.select(F.spark_partition_id().alias("task")), "task")
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_hot_key_is_sorted_across_multiple_tasks(spark, events):
    chunked_df = ordering.sort_into_chunks(
        make_df(spark, EVENTS_SCHEMA, events), ["key", "time", "id"]
    )
    assert (
        max(Counter(column(chunked_df, ordering.CHUNK_ID)).values()) < len(events) / 4
    )


def test_rows_are_numbered_within_their_group(spark, events):
    events_df = make_df(spark, EVENTS_SCHEMA, events)
    numbered_df = ordering.number_rows(
        events_df, ["time", "id"], "number", within=["key"], size="size"
    )
    expected = [
        (key, *row, row_number, len(group))
        for key, group in group_by_key(events).items()
        for row_number, row in enumerate(group)
    ]
    assert_rows_equal(numbered_df, expected)


def test_running_aggregates_span_chunk_boundaries(spark, events):
    aggregates = {"total": (F.sum, "time"), "top": (F.max, "id")}
    events_df = make_df(spark, EVENTS_SCHEMA, events)
    result_df = ordering.with_running_aggregates(
        events_df, ["key"], ["time", "id"], **aggregates
    )
    expected = []
    for key, group in group_by_key(events).items():
        times, ids, _ = zip(*group)
        cumulative = zip(
            group, itertools.accumulate(times), itertools.accumulate(ids, max)
        )
        expected += [(key, *row, total, max_id) for row, total, max_id in cumulative]
    assert_rows_equal(result_df, expected)


def test_runs_span_chunk_boundaries(spark, events):
    events += [("steady", 1, event_id, "r") for event_id in range(300)]
    expected = []
    for key, group in group_by_key(events).items():
        runs = [list(run) for _, run in itertools.groupby(group, lambda row: row[2])]
        starts = [run[0][0] for run in runs] + [None]
        expected += [
            (key, n, r[0][2], *starts[n : n + 2], len(r)) for n, r in enumerate(runs)
        ]
    runs = collapse_runs(
        make_df(spark, EVENTS_SCHEMA, events), ["key"], "time", ["id"], "state"
    )
    assert_rows_equal(runs, expected)


def test_asof_join_matches_latest_record_at_or_before_event_time(spark, events):
    history_rows = [
        (key, time, f"{key}@{time}")
        for key in ("hot", "a", None)
        for time in (9, 30, None)
    ]
    events.append(("hot", None, -1, "r"))

    def get_expected_match(key, time):
        can_match = key in ("hot", "a") and time is not None
        return max(
            ((t, f"{key}@{t}") for t in (9, 30) if can_match and t <= time),
            default=None,
        )

    history_df = make_df(spark, "key string, time int, note string", history_rows)
    joined_df = asof_join(
        make_df(spark, EVENTS_SCHEMA, events), history_df, ["key"], "time", "fact"
    )
    assert_rows_equal(
        joined_df, [(*row, get_expected_match(*row[:2])) for row in events]
    )


def test_overlapping_intervals_count_events_independently(spark, events):
    bounds = [(0, 99), (5, 5), (5, 40), (40, 41), (95, 99)]
    intervals = [
        (key, *endpoints) for key in ("hot", "a", "silent") for endpoints in bounds
    ]
    expected = []
    for key, start, end in intervals:
        event_times = [
            time
            for event_key, time, *_ in events
            if event_key == key and start <= time <= end
        ]
        expected.append(
            (key, start, end, len(event_times), min(event_times, default=None))
        )
    intervals_df = make_df(spark, "key string, start int, end int", intervals)
    counts_df = count_events_in_intervals(
        intervals_df,
        make_df(spark, EVENTS_SCHEMA, events),
        ["key"],
        "start",
        "end",
        "time",
    )
    assert_rows_equal(counts_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_avoids_skew_when_table_is_too_large_to_broadcast(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(90_000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = joins.lookup(skewed_df, lookup_df, ["key"], how, broadcast_bytes=1_000)
    baseline_df = skewed_df.join(lookup_df, "key", how).select(*joined_df.columns)
    assert (
        joined_df.toArrow().sort_by("id").to_pydict()
        == baseline_df.toArrow().sort_by("id").to_pydict()
    )
    assert max_task_fraction(joined_df) < 0.25 < max_task_fraction(baseline_df)


def test_fits_broadcast_uses_data_size_not_row_count(spark):
    assert joins.fits_broadcast(spark.range(100), max_bytes=5_000)
    assert not joins.fits_broadcast(
        spark.range(1).selectExpr("space(6000)"), max_bytes=5_000
    )
    nested_df = spark.range(1).selectExpr(
        "array(struct(map(1, space(6000)) AS `a.b`)) AS deep"
    )
    assert not joins.fits_broadcast(nested_df, max_bytes=5_000)


@pytest.mark.parametrize("values_per_task", [VALUES_PER_TASK, 4, 0])
def test_statistics_are_exact_regardless_of_partitioning(
    spark, samples, values_per_task
):
    quantiles = {"low": 0.01, "median": 0.5}
    expected = [
        (key, len(v), min(v), max(v), statistics.mean(v), sample_stddev(v))
        + tuple(np.quantile(v, list(quantiles.values())).tolist())
        for key, v in samples.items()
    ]
    assert_rows_equal(
        describe_histogram(
            counts_of(spark, samples), ["key"], quantiles, values_per_task
        ),
        expected,
    )


@pytest.mark.parametrize("values_per_task", [VALUES_PER_TASK, 0])
def test_sigma_clip_iterates_until_convergence(spark, samples, values_per_task):
    expected = []
    for key, values in samples.items():
        remaining, passes = values, 0
        while True:
            mean, stddev = statistics.mean(remaining), sample_stddev(remaining) or 0.0
            inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
            if inliers == remaining:
                break
            remaining, passes = inliers, passes + 1
        expected.append((key, len(values), len(remaining), passes, mean, stddev))
    clipped_df = sigma_clip(counts_of(spark, samples), ["key"], 3.0, values_per_task)
    assert_rows_equal(
        clipped_df.select("key", "size", "kept", "passes", "mean", "deviation"),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_find_roots_resolves_chains_and_detects_cycles(spark, broadcast_bytes):
    chain = {node: node - 1 for node in range(1, 18)}
    star = dict.fromkeys(range(1_000, 4_000), 17)
    parents = {
        0: None,
        **chain,
        **star,
        50: 404,
        51: 50,
        60: 60,
        70: 71,
        71: 72,
        72: 70,
        73: 70,
    }
    expected = [(node, 0, node, False) for node in (0, *chain)]
    expected += [(node, 0, 18, False) for node in star]
    expected += [(50, 50, 0, True), (51, 50, 1, True)]
    expected += [(node, None, None, None) for node in (60, 70, 71, 72, 73)]
    edges_df = make_df(spark, "node int, parent int", parents.items())
    assert_rows_equal(find_roots(edges_df, broadcast_bytes), expected)


def test_kmeans_separates_clusters_despite_poor_initialization(spark):
    points_df = make_df(
        spark, "x double", [(x,) for x in (0.0, 1.0, 2.0, 10.0, 11.0, 12.0)]
    )
    result = refine_clusters(points_df, ["x"], start=F.expr("int(x > 0)"))
    assert result.means == {0: [1.0], 1: [11.0]}


def test_bind_cells_maps_by_position_and_rejects_length_mismatches(spark):
    cell_arrays = [[" a", None], ["", "b"], ["short"], ["too", "long", "!"], None]
    records_df = make_df(
        spark, "record_id int, cells array<string>", enumerate(cell_arrays)
    )
    valid_df, rejected_df = bind_cells(records_df, ["first name", "x.y"])
    assert valid_df.columns == ["record_id", "first name", "x.y"]
    assert_rows_equal(valid_df, [(0, " a", None), (1, "", "b")])
    assert column(rejected_df, "record_id") == [2, 3, 4]
    with pytest.raises(ValueError, match="must differ"):
        bind_cells(records_df, ["name", "NAME"])
