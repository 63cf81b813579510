"""Tests that the date and time functions use UTC regardless of the session time zone."""

from datetime import timedelta

from settlewatch.functions.times import shift, utc_date, utc_hour, utc_midnight
from settlewatch.schemas import TIMESTAMP, struct_of
from tests.helpers import at, make_df, collect_rows

# Before the epoch, on both sides of midnight, and the day before a DST transition in the session time zone.
TIMESTAMPS = [
    "1969-12-31 23:59:59.5",
    "2024-01-09 23:59:59.999999",
    "2024-01-10 00:00",
    "2024-03-09 20:00",
]


def test_date_parts_and_shifts_match_python_datetime(spark):
    day = timedelta(days=1)
    result_df = make_df(
        spark,
        [{"moment": at(text)} for text in TIMESTAMPS],
        struct_of(moment=TIMESTAMP),
    ).withColumns(
        {
            "date": utc_date("moment"),
            "hour": utc_hour("moment"),
            "shifted": shift("moment", day),
            "midnight": utc_midnight("moment", 2),
        }
    )
    for row in collect_rows(result_df):
        timestamp = row["moment"]
        assert (row["date"], row["hour"]) == (timestamp.date(), f"{timestamp.hour:02}")
        assert row["shifted"] == timestamp + day
        assert row["midnight"] == at(str(timestamp.date())) + 2 * day
