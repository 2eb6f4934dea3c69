"""Test time-bucketed sessionization against a single pass over each key's full history."""

import random
from collections import Counter

import pytest

from kerfline.operators.sessions import join_sessions

SESSION_GAP_SECONDS = 10


def reference_sessionize(intervals: list[tuple]) -> Counter:
    sessions_by_key: dict[str | None, list[list[int]]] = {}
    for key, start, end in sorted(intervals, key=lambda interval: interval[1]):
        sessions = sessions_by_key.setdefault(key, [])
        if sessions and start - sessions[-1][1] <= SESSION_GAP_SECONDS:
            sessions[-1][1:] = max(sessions[-1][1], end), sessions[-1][2] + 1
        else:
            sessions.append([start, end, 1])
    return Counter(
        (key, *session)
        for key, sessions in sessions_by_key.items()
        for session in sessions
    )


def sessionize_with_spark(
    spark, intervals: list[tuple], slots_per_stretch: int
) -> Counter:
    intervals_df = spark.createDataFrame(
        intervals, "key string, first long, last long"
    ).selectExpr(
        "key",
        "timestamp_seconds(first) AS first_time",
        "timestamp_seconds(last) AS last_time",
        "1L AS spans",
    )
    sessions_df = join_sessions(
        intervals_df, ["key"], SESSION_GAP_SECONDS, ["spans"], slots_per_stretch
    )
    assert sessions_df.dtypes == intervals_df.dtypes
    epoch_exprs = ("unix_seconds(first_time)", "unix_seconds(last_time)")
    return Counter(
        map(tuple, sessions_df.selectExpr("key", *epoch_exprs, "spans").collect())
    )


@pytest.mark.parametrize("slots_per_stretch", [1, 12, 100_000])
def test_sessions_are_independent_of_time_bucket_size(
    spark, many_chunks, slots_per_stretch
):
    rng = random.Random(5)
    intervals = []
    for _ in range(600):
        start = rng.randrange(-4_000, 4_000)
        duration = rng.choices([0, 15, 400], [80, 18, 2])[0]
        intervals.append((rng.choice(["a", "b", None]), start, start + duration))
    intervals += intervals[:20]
    intervals += [
        ("at the gap", SESSION_GAP_SECONDS * n, SESSION_GAP_SECONDS * n)
        for n in range(50)
    ]
    intervals += [
        ("past the gap", (SESSION_GAP_SECONDS + 1) * n, (SESSION_GAP_SECONDS + 1) * n)
        for n in range(50)
    ]
    assert sessionize_with_spark(
        spark, intervals, slots_per_stretch
    ) == reference_sessionize(intervals)


def test_empty_input_returns_no_sessions(spark):
    assert not sessionize_with_spark(spark, [], 12)
