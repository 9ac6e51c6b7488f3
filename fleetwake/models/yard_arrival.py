"""Predict the probability that a truck near the main yard arrives within 30 minutes."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from fleetwake.functions.geo import (
    MAIN_YARD,
    Box,
    distance_km,
    position_col,
    in_main_yard,
    make_point,
)
from fleetwake.functions.times import HOUR, MINUTE, floor_timestamp, add_seconds
from fleetwake.models.holdout import holdout_start, split_at
from fleetwake.operators.tracks import Leg, with_neighbour_fixes
from fleetwake.session import materialize

APPROACH_BOX = Box(min_lat=41.3, max_lat=42.4, min_lon=-88.2, max_lon=-87.1)
HORIZON_SECONDS = 30 * MINUTE


@dataclass(frozen=True)
class YardArrivalModel:
    """A logistic regression on a truck's distance to the yard and its approach speed."""

    intercept: float
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, examples: DataFrame) -> "YardArrivalModel":
        """Fit the model, falling back to the smoothed base rate if either class has no examples."""
        label = col("arrived")
        n_positive, n_negative = examples.select(
            count_if(label), count_if(~label)
        ).first()
        if not (n_positive and n_negative):
            return cls(math.log((n_positive + 1) / (n_negative + 1)))
        training_rows = examples.select(
            array_to_vector("features").alias("features"),
            label.cast("int").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
            training_rows
        )
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the predicted arrival `probability`."""
        terms = (
            weight * col("features")[index] for index, weight in enumerate(self.weights)
        )
        log_odds = sum(terms, lit(self.intercept))
        return examples.withColumn("probability", 1 / (1 + exp(-log_odds)))


def build_arrival_examples(pings: DataFrame) -> DataFrame:
    """Build `features` and the `arrived` label for pings near the yard but outside it."""
    leg = Leg.arriving()
    is_driving = leg.usable() & leg.moving()
    progress_km = _km_to_yard(col("previous")) - col("km")
    km = col("km")
    kmh = col("kmh")
    approach_ratio = col("aim")
    km_at_horizon = km - approach_ratio * kmh * HORIZON_SECONDS / HOUR
    reachability = 1 / (1 + exp(km_at_horizon / 3))
    features = array(
        km,
        log1p(km),
        (kmh > 0).cast("double"),
        approach_ratio,
        greatest(approach_ratio, lit(0)) ** 8,
        log1p(greatest(km_at_horizon, lit(0))),
        reachability,
        reachability * approach_ratio**8,
        reachability * log1p(km),
    )
    nearby_pings = (
        with_neighbour_fixes(pings, previous=-1)
        .filter(APPROACH_BOX.holds(position_col()) & ~in_main_yard())
        .withColumn("km", _km_to_yard(position_col()))
        .withColumns(
            {
                "kmh": when(is_driving, leg.kmh).otherwise(0),
                "aim": when(is_driving, progress_km / leg.km).otherwise(0),
            }
        )
        .select("truck_id", "event_ts", features.alias("features"))
    )
    return _with_arrival_label(nearby_pings, pings.filter(in_main_yard()))


def predict_held_out_arrivals(pings: DataFrame) -> DataFrame:
    """Train on data before the latest ingest day, and score each nearby ping on that day."""
    split_flags = split_at(
        holdout_start(pings), "event_ts", add_seconds("event_ts", HORIZON_SECONDS)
    )
    examples = materialize(build_arrival_examples(pings).select("*", *split_flags))
    model = YardArrivalModel.fit(examples.filter("training"))
    predictions = model.predict(examples.filter("held_out"))
    return predictions.select("truck_id", "event_ts", "arrived", "probability")


def _km_to_yard(position: Column) -> Column:
    def clamp(name: str, low: float, high: float) -> Column:
        return greatest(least(position[name], lit(high)), lit(low))

    closest_point = make_point(
        clamp("latitude", MAIN_YARD.min_lat, MAIN_YARD.max_lat),
        clamp("longitude", MAIN_YARD.min_lon, MAIN_YARD.max_lon),
    )
    return distance_km(position, closest_point)


def _with_arrival_label(nearby_pings: DataFrame, yard_pings: DataFrame) -> DataFrame:
    """Add the `arrived` label using an equi-join against one row per truck and 30-minute bucket.

    A yard ping follows within the horizon if and only if the current bucket's last yard ping is
    later than this ping, or the next bucket's first yard ping is within the horizon.
    """
    event_ts = col("event_ts")
    bucket = floor_timestamp("event_ts", HORIZON_SECONDS)
    is_current_bucket = col("slot") == bucket
    yard_times = (
        yard_pings.withColumn(
            "slot", explode(array(bucket, add_seconds(bucket, -HORIZON_SECONDS)))
        )
        .groupBy("truck_id", "slot")
        .agg(
            F.max(when(is_current_bucket, event_ts)).alias("last_of_slot"),
            F.min(when(~is_current_bucket, event_ts)).alias("first_of_next"),
        )
    )
    horizon_end = add_seconds(event_ts, HORIZON_SECONDS)
    arrived = (col("last_of_slot") > event_ts) | (col("first_of_next") <= horizon_end)
    return (
        nearby_pings.withColumn("slot", bucket)
        .join(yard_times, ["truck_id", "slot"], "left")
        .select(*nearby_pings.columns, arrived.eqNullSafe(True).alias("arrived"))
    )
