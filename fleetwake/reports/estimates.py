"""Approximate aggregations using sketches whose size is bounded regardless of fleet size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    to_date,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from fleetwake.functions.text import clean_id
from fleetwake.functions.times import DAY, HOUR, floor_timestamp, ingest_lag
from fleetwake.operators.joins import join_dimension
from fleetwake.schemas import BIGINT, STRING, TIMESTAMP, TableSpec

# 2^14 registers take at most 16 kB and have a standard error of 0.8%.
HLL_PRECISION = 14
# Limits the percentile rank error to 1/2,000 of the group size.
PERCENTILE_ACCURACY = 2000
# Enough counters to keep a frequent ID's count error below 0.1% of the daily row count.
MAX_TRACKED_IDS = 4096

HOURLY_ACTIVITY = TableSpec(
    "hourly_truck_sketches",
    {
        "hour": TIMESTAMP,
        "region": STRING,
        "pings": BIGINT,
        "trucks_sketch": BinaryType(),
    },
    "Per ingest hour and region: the pings, and a HyperLogLog sketch of the trucks heard.",
)


def build_hourly_sketches(pings: DataFrame, trucks: DataFrame) -> DataFrame:
    """Aggregate pings into `HOURLY_ACTIVITY` rows, which can be appended incrementally."""
    return (
        join_dimension(pings, trucks.select("truck_id", "region"), "truck_id")
        .groupBy(floor_timestamp("_ingested_at", HOUR).alias("hour"), "region")
        .agg(
            count("*").alias("pings"),
            hll_sketch_agg(xxhash64("truck_id"), HLL_PRECISION).alias("trucks_sketch"),
        )
    )


def estimate_active_trucks(sketches: DataFrame) -> DataFrame:
    """Sum pings and estimate distinct trucks from sketches, per region by hour, day and overall."""
    periods = create_map(
        *(lit("hour"), col("hour")),
        *(lit("day"), floor_timestamp("hour", DAY)),
        *(lit("all"), lit(None)),
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "region")
        .agg(
            F.sum("pings").alias("pings"),
            hll_sketch_estimate(hll_union_agg("trucks_sketch")).alias("trucks"),
        )
    )


def estimate_lag_percentiles(
    pings: DataFrame, trucks: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate ingest lag percentiles per day and depot. Values are observed, not interpolated."""
    lags = percentile_approx(
        ingest_lag(), [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    lag_by_percentile = map_from_arrays(lit(list(percentiles)), "lags")
    return (
        join_dimension(pings, trucks.select("truck_id", "home_depot"), "truck_id")
        .groupBy(to_date("_ingested_at").alias("ingest_date"), "home_depot")
        .agg(count("*").alias("pings"), lags.alias("lags"))
        .select("*", explode(lag_by_percentile).alias("percentile", "lag_seconds"))
        .select("ingest_date", "home_depot", "percentile", "pings", "lag_seconds")
    )


def find_heavy_hitter_trucks(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find truck IDs that account for at least `min_share` of a day's rows.

    The threshold is lowered by the sketch's error bound to avoid false negatives, so IDs just
    below `min_share` may also be returned.
    """
    threshold = min_share - 0.001
    if threshold < 0.001:
        raise ValueError("The sketch cannot tell shares below 0.2% from noise.")
    top_k = call_function(
        "approx_top_k", col("truck_id"), lit(int(2 / threshold)), lit(MAX_TRACKED_IDS)
    )
    return (
        bronze.select("_ingested_at", clean_id("truck_id").alias("truck_id"))
        .filter(col("truck_id").isNotNull())
        .groupBy(to_date("_ingested_at").alias("ingest_date"))
        .agg(top_k.alias("busiest"), count("*").alias("day_rows"))
        .select(
            "ingest_date",
            inline("busiest").alias("truck_id", "estimated_rows"),
            "day_rows",
        )
        .filter(col("estimated_rows") >= threshold * col("day_rows"))
    )
