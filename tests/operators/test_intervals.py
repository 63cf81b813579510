"""Test interval and as-of joins against brute-force comparison."""

import random
from datetime import timedelta

from settlewatch import schemas
from settlewatch.operators.intervals import with_next_run, join_intervals
from settlewatch.schemas import LONG, TIMESTAMP, struct_of
from tests.helpers import at, make_df, collect_as_map

_rng = random.Random(0)


def moment():
    """Return a random timestamp on a six-hour grid, including midnights, so events often fall exactly on a boundary."""
    return at("2024-01-01 00:00") + timedelta(hours=6 * _rng.randrange(40))


EVENT_TIMES = {event_id: moment() for event_id in range(200)}
INTERVALS = {interval_id: (moment(), moment()) for interval_id in range(25)}
RUNS = sorted((moment(), f"run-{index}") for index in range(14))


def make_events_df(spark):
    records = [
        {"row": event_id, "time": time}
        for event_id, time in [*EVENT_TIMES.items(), (-1, None)]
    ]
    return make_df(spark, records, struct_of(row=LONG, time=TIMESTAMP))


def test_event_joins_every_interval_that_strictly_contains_it(spark):
    records = [
        {"span": interval_id, "start": start, "end": end}
        for interval_id, (start, end) in INTERVALS.items()
    ]
    intervals = make_df(
        spark,
        [*records, {"span": -1}],
        struct_of(span=LONG, start=TIMESTAMP, end=TIMESTAMP),
    )
    result = (
        join_intervals(make_events_df(spark), "time", intervals, "start", "end")
        .select("row", "span")
        .collect()
    )
    assert sorted(result) == [
        (event_id, interval_id)
        for event_id, time in EVENT_TIMES.items()
        for interval_id, (start, end) in INTERVALS.items()
        if start < time < end
    ]


def test_event_joins_first_run_at_or_after_its_timestamp(spark):
    runs = make_df(
        spark,
        [{"run_id": run_id, "run_date": date} for date, run_id in RUNS],
        schemas.JOB_RUNS,
    )
    candidate_runs = {
        event_id: [run_id for date, run_id in RUNS if date >= time]
        for event_id, time in EVENT_TIMES.items()
    }
    result = collect_as_map(
        with_next_run(make_events_df(spark), "time", runs), "row", "run_id"
    )
    assert result == {
        event_id: run_ids[0] for event_id, run_ids in candidate_runs.items() if run_ids
    }
