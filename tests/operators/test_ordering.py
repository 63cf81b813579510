"""Tests that sliced operators match native window functions regardless of slice boundaries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from settlewatch.operators.ordering import (
    with_row_number,
    with_running_sums,
    with_previous_row,
)
from settlewatch.schemas import LONG, STRING, struct_of
from tests.helpers import assert_same_rows, make_df


@pytest.fixture
def skewed(uncoalesced):
    rng = random.Random(0)
    records = [
        {
            "key": rng.choice(["hot"] * 6 + [None, "", f"k{position % 40}"]),
            "place": position,
            "value": value,
        }
        for position in rng.sample(range(-500, 5000), 900)
        for value in [rng.choice([None, -3, 1, 7])]
    ]
    return make_df(uncoalesced, records, struct_of(key=STRING, place=LONG, value=LONG))


@pytest.fixture(params=["sampled", "given"])
def slice_by(request, spark):
    return F.floor(F.col("place") / 37) if request.param == "given" else None


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_match_window_sum(skewed, keys, slice_by):
    window = Window.partitionBy(*keys)
    expected_df = skewed.withColumns(
        {
            "running_value": F.sum("value").over(window.orderBy("place")),
            "total_value": F.sum("value").over(window),
        }
    )
    assert_same_rows(
        with_running_sums(skewed, keys, ["place"], ["value"], slice_by).toArrow(),
        expected_df.toArrow(),
    )


def test_row_number_matches_window_row_number(skewed, slice_by):
    expected_df = skewed.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy("place"))
    )
    assert_same_rows(
        with_row_number(skewed, ["key"], ["place"], "number", slice_by).toArrow(),
        expected_df.toArrow(),
    )


def test_previous_row_matches_window_lag(skewed, slice_by):
    previous_row = F.lag(F.struct("place", "value")).over(
        Window.partitionBy("key").orderBy("place")
    )
    actual_df = with_previous_row(
        skewed, ["key"], ["place"], ["place", "value"], slice_by
    )
    assert (
        actual_df.sort("place").collect()
        == skewed.withColumn("previous", previous_row).sort("place").collect()
    )
