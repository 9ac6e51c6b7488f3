"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from fleetwake.queries.quality import approx_chatty_trucks, approx_lag_quantiles
from fleetwake.queries.shared_sql import seconds
from fleetwake.queries.trucks import approx_active_trucks
from fleetwake.reports.estimates import (
    estimate_active_trucks,
    find_heavy_hitter_trucks,
    build_hourly_sketches,
)
from fleetwake.schemas import TRUCKS
from tests.support import at, run_sql, create_table_df, collect_sorted_rows

ACTIVE_TRUCKS_SQL = """
SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, _ingested_at) END AS period, region,
       count(*), count(DISTINCT truck_id)
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM ping_history)
LEFT JOIN truck_details USING (truck_id) GROUP BY ALL
"""
SORTED_LAGS_SQL = f"""
SELECT _ingested_at::DATE, home_depot, list_sort(list({seconds("event_ts", "_ingested_at")}))
FROM ping_history LEFT JOIN truck_details USING (truck_id) GROUP BY ALL
"""
ROWS_PER_ID_SQL = """
SELECT _ingested_at::DATE AS day, trim(truck_id, ' ') AS id, count(*),
       (sum(count(*)) OVER (PARTITION BY day))::BIGINT
FROM bronze_pings WHERE id <> '' GROUP BY day, id
"""


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Use the largest sample (sketches are exact on small inputs) and the edge-case dataset."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_active_truck_estimates_are_within_five_percent(spark, data_dir):
    estimated = collect_sorted_rows(approx_active_trucks(spark, data_dir))
    exact = collect_sorted_rows(run_sql(data_dir, ACTIVE_TRUCKS_SQL))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[4] == pytest.approx(exact_row[4], rel=0.05, abs=1)


def test_merged_hourly_sketches_count_each_truck_once_in_large_fleet(spark):
    pings_df = spark.range(150_000).select(
        (col("id") % 50_000).cast("string").alias("truck_id"),
        timestamp_seconds(col("id") / 10).alias("_ingested_at"),
    )
    sketches_df = build_hourly_sketches(pings_df, create_table_df(spark, TRUCKS))
    overall = estimate_active_trucks(sketches_df).filter("grain = 'all'").first()
    assert (overall.pings, overall.trucks) == (150_000, pytest.approx(50_000, rel=0.03))


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags_by_group = {
        (day, depot): lags
        for day, depot, lags in collect_sorted_rows(run_sql(data_dir, SORTED_LAGS_SQL))
    }
    rows = collect_sorted_rows(approx_lag_quantiles(spark, data_dir))
    assert len({row[:3] for row in rows}) == len(rows) == 3 * len(lags_by_group)
    for day, depot, percentile, ping_count, lag in rows:
        lags = lags_by_group[day, depot]
        min_rank = bisect_left(lags, lag) + 1
        max_rank = bisect_right(lags, lag)
        tolerance = ping_count / 200 + 1
        assert ping_count == len(lags) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile * ping_count / 100
            <= max_rank + tolerance
        )


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, data_dir):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_chatty_trucks(spark, data_dir))
    }
    for day, truck_id, row_count, daily_total in collect_sorted_rows(
        run_sql(data_dir, ROWS_PER_ID_SQL)
    ):
        estimate = heavy_hitters.pop((day, truck_id), None)
        if estimate:
            assert row_count >= 0.008 * daily_total
            assert estimate == (
                pytest.approx(row_count, abs=0.002 * daily_total),
                daily_total,
            )
        else:
            assert row_count < 0.01 * daily_total
    assert not heavy_hitters


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    truck_id = when(row_id % 100 == 0, "chatty").when(row_id % 130 == 1, "busy")
    bronze_df = spark.range(200_000).select(
        truck_id.otherwise(row_id.cast("string")).alias("truck_id"),
        lit(at()).alias("_ingested_at"),
    )
    (heavy_hitter,) = find_heavy_hitter_trucks(bronze_df).collect()
    assert (heavy_hitter.truck_id, heavy_hitter.estimated_rows) == (
        "chatty",
        pytest.approx(2000, abs=400),
    )
