"""Test time-sliced operators against a pure Python reference over each key's full history."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, count

from tests.helpers import collect_multiset, collect_tuples, parse_utc
from vaultmere.operators.sessions import sessionize
from vaultmere.operators.timeline import Timeline
from vaultmere.sources.literals import literal_table

GAP = timedelta(minutes=10)
STEPS = [
    timedelta(0),
    GAP / 10,
    GAP / 2,
    GAP,
    GAP + timedelta(microseconds=1),
    50 * GAP,
]


@pytest.fixture(scope="module")
def histories():
    """Ordered (key, time, id, value) rows per key. Timestamps cross the Unix epoch."""
    rng, rows = random.Random(3), []
    for key, num_events in {"busy": 400, "quiet": 30, "once": 1}.items():
        event_time = parse_utc("1969-12-30")
        for _ in range(num_events):
            event_time += rng.choice(STEPS)
            rows.append(
                (key, event_time, len(rows), rng.choice([None, None, None, 1, 2, 3]))
            )
    return [list(history) for _, history in groupby(rows, key=lambda row: row[0])]


@pytest.fixture
def events(spark, histories):
    rows = [row for history in histories for row in reversed(history)]
    return literal_table(spark, rows, "key string, time timestamp, id int, value int")


@pytest.fixture(
    params=[GAP / 3, 6 * GAP, None], ids=["narrow slices", "wide slices", "row ranges"]
)
def timeline(request, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return Timeline(["key"], "time", ["id"], slice_width=request.param)


def consecutive_pairs(histories):
    return [pair for history in histories for pair in pairwise(history)]


def test_closely_preceded(timeline, events, histories):
    expected = [
        (curr[2], prev[2])
        for prev, curr in consecutive_pairs(histories)
        if curr[1] - prev[1] <= GAP
    ]
    assert collect_multiset(
        timeline.closely_preceded(events, GAP).select("id", "previous.id")
    ) == Counter(expected)


def test_trailing_sums(timeline, events, histories):
    expected = {
        event_id: sum(
            other[2] for other in history if event_time - GAP <= other[1] <= event_time
        )
        for history in histories
        for _, event_time, event_id, _ in history
    }
    sums_df = timeline.with_trailing_sums(events, GAP, {"total": col("id")})
    assert collect_multiset(sums_df.select("id", "total")) == Counter(expected.items())


def test_next_row_is_found_across_empty_slices(timeline, events, histories):
    next_df = timeline.with_next(events, "id").select(
        "id", col("next.id").alias("next")
    )
    assert collect_multiset(next_df.dropna()) == Counter(
        (prev[2], curr[2]) for prev, curr in consecutive_pairs(histories)
    )


def test_changes_of(timeline, events, histories):
    first_rows = [history[0] for history in histories]
    changed_rows = [
        curr for prev, curr in consecutive_pairs(histories) if prev[3] != curr[3]
    ]
    assert collect_multiset(timeline.changes_of(events, "value")) == Counter(
        first_rows + changed_rows
    )


def test_fill_forward(timeline, events, histories):
    expected = {}
    for history in histories:
        last_value = None
        for _, _, event_id, value in history:
            expected[event_id] = last_value = value or last_value
    assert (
        dict(
            collect_tuples(timeline.fill_forward(events, "value").select("id", "value"))
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("seconds", "tiebreak", "keeps_time_slices"),
    [("id * 60", "id", True), ("0", "key", True), ("0", "id", False)],
    ids=["spread over weeks", "copies of one row", "one huge batch"],
)
def test_hot_key_uses_range_partitioning_only_for_bursts_of_distinct_rows(
    spark, seconds, tiebreak, keeps_time_slices
):
    columns = (
        "id",
        "if(id % 3 = 0, 0, id) AS key",
        f"timestamp_seconds({seconds}) AS time",
    )
    df = spark.range(60_000).selectExpr(*columns)
    fitted_timeline = Timeline(["key"], "time", [tiebreak]).fitted_to(df)
    assert (fitted_timeline.slice_width is not None) == keeps_time_slices


def test_sessionize(events, histories):
    sessions = []
    for history in histories:
        sessions.append([history[0]])
        for prev, curr in pairwise(history):
            if curr[1] - prev[1] > GAP:
                sessions.append([])
            sessions[-1].append(curr)

    result_df = sessionize(
        events, "key", "time", GAP, distinct="value", totals={"n": count("*")}
    )
    assert collect_multiset(result_df) == Counter(
        (
            rows[0][0],
            rows[0][1],
            rows[-1][1],
            len({row[3] for row in rows} - {None}),
            len(rows),
        )
        for rows in sessions
    )
