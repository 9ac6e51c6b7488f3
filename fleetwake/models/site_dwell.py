"""Predict the dwell time of a truck that has just arrived at a delivery site.

Dwell times are roughly log-normal for each site, so the model is the site's mean log dwell time,
shrunk towards the fleet-wide mean when the site has few visits. Exponentiating it estimates the
median dwell time, which minimizes absolute error.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit, log, zeroifnull

from fleetwake.functions.times import MINUTE
from fleetwake.models.holdout import holdout_start, split_at
from fleetwake.reports.places import visits
from fleetwake.session import materialize

# Shorter visits are trucks driving past; longer ones are trucks parked overnight.
SHORTEST_MINUTES, LONGEST_MINUTES = 5, 240
# The weight of the fleet-wide prior, as an equivalent number of site visits.
PRIOR_VISITS = 2


def build_dwell_examples(pings: DataFrame, geofences: DataFrame) -> DataFrame:
    """Return site visits of a plausible duration for a delivery, with their `dwell_minutes`."""
    return (
        visits(pings, geofences, "site")
        .withColumn("dwell_minutes", col("dwell_seconds") / MINUTE)
        .filter(col("dwell_minutes").between(SHORTEST_MINUTES, LONGEST_MINUTES))
    )


def predict_dwell(training: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add `predicted_minutes` by `geofence_id`. Unseen sites fall back to the fleet-wide estimate."""
    log_dwell = log("dwell_minutes")
    default_log_mean = math.log(SHORTEST_MINUTES * LONGEST_MINUTES) / 2
    fleet_log_mean = training.select(
        coalesce(avg(log_dwell), lit(default_log_mean))
    ).scalar()
    site_stats = training.groupBy("geofence_id").agg(
        F.sum(log_dwell).alias("log_stays"), count("*").alias("visits")
    )
    smoothed_log_mean = (zeroifnull("log_stays") + PRIOR_VISITS * fleet_log_mean) / (
        zeroifnull("visits") + PRIOR_VISITS
    )
    return arrivals.join(site_stats, "geofence_id", "left").select(
        *arrivals.columns, exp(smoothed_log_mean).alias("predicted_minutes")
    )


def predict_held_out_dwell(pings: DataFrame, geofences: DataFrame) -> DataFrame:
    """Train on data before the latest ingest day, and predict dwell for visits starting that day."""
    split_flags = split_at(holdout_start(pings), "entered_ts", col("last_inside_ts"))
    columns = ["truck_id", "geofence_id", "entered_ts", "dwell_minutes"]
    examples = materialize(
        build_dwell_examples(pings, geofences).select(*columns, *split_flags)
    )
    return predict_dwell(
        examples.filter("training"), examples.filter("held_out").select(*columns)
    )
