"""Tests that window operators give the same results on sliced and unsliced keys, without task skew."""

import math
import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fleetwake.operators.ordered import (
    aggregate_runs,
    exact_percentiles,
    with_neighbours,
    with_preceding_aggregates,
    with_row_number,
)
from fleetwake.operators.slices import SLICE_COLUMN, Slices
from fleetwake.session import create_local_df
from tests.support import assert_rows_equal, get_physical_plan

_rng = random.Random(1)
# The hot key has short runs, then one that spans many slices, then short ones again.
_SHORT_RUNS = [_rng.choice([1, 1, 2, 3]) for _ in range(150)]
SERIES = {
    "hot": [*_SHORT_RUNS, *[7] * 120, *_SHORT_RUNS],
    "warm": _SHORT_RUNS[:25],
    "lone": [4],
}


@pytest.fixture(params=["whole", "sliced"])
def rows(request, spark):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
    records = [
        (key, *item) for key, values in SERIES.items() for item in enumerate(values)
    ]
    random.Random(2).shuffle(records)
    df = create_local_df(spark, records, "key string, time int, value int")
    assert Slices(df, ["key"], "time").any_cut == (request.param == "sliced")
    return df


def test_with_neighbours_adds_lag_and_lead_values(rows):
    result_df = with_neighbours(rows, ["key"], "time", ["value"], before=-2, after=1)
    expected = [
        (key, time, [None, None, *values][time], [*values, None][time + 1])
        for key, values in SERIES.items()
        for time in range(len(values))
    ]
    assert_rows_equal(
        result_df.select("key", "time", "before.value", col("after.value") + 0),
        expected,
    )


def test_aggregate_runs_groups_consecutive_values(rows):
    runs_df = aggregate_runs(
        with_neighbours(rows, ["key"], "time", ["value"], previous=-1).filter(
            "value <> 2"
        ),
        ["key"],
        "time",
        starts=~col("previous.value").eqNullSafe(col("value")),
        first=(F.min, "time"),
        size=(F.sum, lit(1)),
    )
    expected = [
        (key, next(run)[0], 1 + len(list(run)))
        for key, values in SERIES.items()
        for value, run in groupby(enumerate(values), itemgetter(1))
        if value != 2
    ]
    assert_rows_equal(runs_df, expected)


def test_preceding_aggregates_cover_all_earlier_rows(rows):
    result_df = with_preceding_aggregates(
        rows, ["key"], "time", total=(F.sum, "value"), top=(F.max, "value")
    )
    expected = [
        (key, time, value, sum(values[:time]) or None, max(values[:time], default=None))
        for key, values in SERIES.items()
        for time, value in enumerate(values)
    ]
    assert_rows_equal(result_df, expected)


def test_row_numbers_follow_sort_order(rows):
    numbered_df = with_row_number(rows.filter("key = 'hot'"), "time", "number").select(
        "time", "number"
    )
    assert_rows_equal(
        numbered_df, [(time, time + 1) for time in range(len(SERIES["hot"]))]
    )


def test_percentiles_with_many_ties(rows):
    percentiles = {"least": 0, "median": 50, "high": 73, "greatest": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[max(math.ceil(p * len(values) / 100), 1) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in SERIES.items()
    ]
    assert_rows_equal(exact_percentiles(rows, ["key"], "value", percentiles), expected)


def test_skewed_key_is_sliced_with_single_shuffle(spark):
    id_col = col("id")
    skewed_df = spark.range(90_000).withColumn(
        "key", when(id_col % 3 == 0, 0).otherwise(id_col % 999)
    )
    result_df = with_neighbours(skewed_df, ["key"], "id", ["id"], previous=-1)
    (max_slice_rows,) = (
        result_df.groupBy("key", SLICE_COLUMN).count().select(F.max("count")).first()
    )
    assert max_slice_rows < 90_000 / 15
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1


def test_offset_exceeding_slice_overlap_raises(spark):
    with pytest.raises(ValueError, match="overlap by at most"):
        with_neighbours(spark.range(1), [], "id", ["id"], far=100)
