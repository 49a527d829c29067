"""Compare the bucketed window operators and point-in-time joins with brute-force results."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest

from aerostrata.functions.times import HOUR, MICROSECOND, MINUTE
from aerostrata.operators.sequences import (
    collapse_runs,
    max_of,
    with_running_aggregates,
    min_of,
    sum_of,
    with_trailing_aggregates,
    with_lag_lead,
)
from aerostrata.operators.temporal import (
    OPEN_END,
    asof_join,
    bitemporal_asof_join,
    with_validity_end,
)
from tests.builders import parse_ts, make_df

EVENT_SCHEMA = "key string, time timestamp_ntz, value int"
START = parse_ts("2024-03-09")


def random_key_time_pairs(random, count, step=10 * MINUTE):
    """Generate distinct (key, time) pairs with key skew, many times on bucket boundaries and a few distant outliers."""
    keys = ["busy"] * 8 + ["quiet", ""]
    year_offsets = [0] * 20 + [-90, 400]
    times = (
        START
        + step * random.randrange(300)
        + timedelta(days=365 * random.choice(year_offsets))
        for _ in range(count)
    )
    return sorted({(random.choice(keys), time) for time in times})


@pytest.fixture(params=[1, 2])
def random(request):
    return Random(request.param)


@pytest.fixture
def events(random):
    offsets = [timedelta(0)] * 3 + [MICROSECOND, -MICROSECOND, timedelta(seconds=30)]
    key_times = {
        (key, time + random.choice(offsets))
        for key, time in random_key_time_pairs(random, 200) * 2
    } | {("single", START)}
    return [
        (key, time, random.choice([None, -3, 1, 1, 1, 7]))
        for key, time in sorted(key_times)
    ]


@pytest.fixture
def table(spark, events):
    return make_df(spark, EVENT_SCHEMA, events)


def group_events_by_key(events):
    return [list(rows) for _, rows in groupby(events, key=lambda event: event[0])]


def assert_rows_equal(result_df, expected):
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def values_where(events, key, predicate):
    return [
        value
        for event_key, time, value in events
        if event_key == key and value is not None and predicate(time)
    ]


def test_lag_and_lead_cross_bucket_boundaries(table, events):
    result_df = with_lag_lead(
        table,
        ["key"],
        ["time"],
        previous={"old": "value"},
        following={"new": "value"},
        bucket=HOUR,
    )
    expected = []
    for rows in group_events_by_key(events):
        values = [None, *[value for *_, value in rows], None]
        expected += [
            (*row, values[index], values[index + 2]) for index, row in enumerate(rows)
        ]
    assert_rows_equal(result_df, expected)


def test_validity_intervals_are_contiguous_with_one_open_end(table, events):
    expected = []
    for rows in group_events_by_key(events):
        ends = [*[time for _, time, _ in rows[1:]], OPEN_END]
        expected += [(*row, end) for row, end in zip(rows, ends, strict=True)]
    assert_rows_equal(with_validity_end(table, ["key"], "time", "end"), expected)


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_accumulate_across_buckets(table, events, inclusive):
    aggregates = {"sum": sum_of("value"), "most": max_of("value")}
    expected = []
    for key, event_ts, value in events:
        values = values_where(
            events, key, event_ts.__ge__ if inclusive else event_ts.__gt__
        )
        expected.append((key, event_ts, value, sum(values), max(values, default=None)))
    assert_rows_equal(
        with_running_aggregates(
            table, ["key"], ["time"], aggregates, inclusive=inclusive, bucket=HOUR
        ),
        expected,
    )


@pytest.mark.parametrize("tick", [MICROSECOND, 10 * MINUTE], ids=str)
def test_trailing_window_excludes_both_bounds(spark, random, table, events, tick):
    queries = random_key_time_pairs(random, 200)
    duration = 2 * HOUR
    expected = []
    for key, query_ts in queries:
        values = values_where(
            events,
            key,
            lambda time, query_ts=query_ts: query_ts - duration < time < query_ts,
        )
        expected.append((key, query_ts, sum(values), min(values, default=None)))
    queries_df = make_df(spark, "key string, time timestamp_ntz", queries)
    aggregates = {"sum": sum_of("value"), "least": min_of("value")}
    assert_rows_equal(
        with_trailing_aggregates(
            queries_df, table, ["key"], "time", duration, aggregates, tick
        ),
        expected,
    )


@pytest.mark.parametrize("bucket", [HOUR, 12 * HOUR])
def test_collapse_runs_merges_across_buckets(spark, events, bucket):
    events = [(key, time, value or 1) for key, time, value in events]
    events_df = make_df(spark, EVENT_SCHEMA, events)
    expected = []
    for rows in group_events_by_key(events):
        runs = [list(run) for _, run in groupby(rows, key=lambda event: event[2])]
        ends = [*[run[0][1] for run in runs[1:]], None]
        expected += [
            (run[0][0], run[0][2], run[0][1], end, len(run))
            for run, end in zip(runs, ends, strict=True)
        ]
    assert_rows_equal(
        collapse_runs(
            events_df, ["key"], "time", "value", {"rows": sum_of("1")}, bucket
        ),
        expected,
    )


@pytest.mark.parametrize("tick", [MICROSECOND, MINUTE])
def test_asof_join_returns_each_left_row_once(spark, random, table, events, tick):
    queries = [
        *random_key_time_pairs(random, 300) * 2,
        ("absent", START),
        (None, START),
        ("busy", None),
    ]
    expected = [
        (
            key,
            query_ts,
            max(
                (
                    (t, v)
                    for k, t, v in events
                    if k == key and query_ts and t <= query_ts
                ),
                default=None,
            ),
        )
        for key, query_ts in queries
    ]
    queries_df = make_df(spark, "place string, now timestamp_ntz", queries)
    joined_df = asof_join(
        queries_df, table, "key", "time", {"found": ("place", "now")}, tick=tick
    )
    actual = [
        (key, query_ts, matched and tuple(matched))
        for key, query_ts, matched in joined_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_bitemporal_asof_join_excludes_versions_loaded_later(spark, random, events):
    def random_load_ts():
        return START + 7 * HOUR * random.randrange(30)

    versions = sorted({(key, time, random_load_ts()) for key, time, _ in events * 2})
    queries = [
        (key, time, random_load_ts())
        for key, time in random_key_time_pairs(random, 300) * 2
    ]
    expected = []
    for key, query_ts, cutoff_ts in queries:
        visible = [
            (time, known_ts)
            for k, time, known_ts in versions
            if k == key and time <= query_ts and known_ts <= cutoff_ts
        ]
        expected.append((key, query_ts, cutoff_ts, *max(visible, default=(None, None))))
    schema = "key string, time timestamp_ntz, known timestamp_ntz"
    queries_df = make_df(spark, schema, queries)
    versions_df = make_df(spark, schema, versions)
    joined_df = bitemporal_asof_join(
        queries_df, versions_df, "key", "time", "known", "found", MINUTE
    )
    assert_rows_equal(joined_df.select("key", "time", "known", "found.*"), expected)
