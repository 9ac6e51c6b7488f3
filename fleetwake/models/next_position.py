"""Predict a truck's position a few minutes after its last ping.

The model is dead reckoning with learned weights: the predicted displacement is a linear combination
of extrapolations from the last two velocities. Latitude and longitude share one set of weights,
which assumes that trucks drive the same way in every direction.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, cos, inline, lit, radians, struct, when

from fleetwake.functions.times import MINUTE, seconds_between
from fleetwake.models.holdout import holdout_start, split_at
from fleetwake.operators.tracks import (
    MAX_PLAUSIBLE_SPEED_KMH,
    Leg,
    with_neighbour_fixes,
    current_fix,
)
from fleetwake.schemas import PING_FIELDS
from fleetwake.session import materialize

HORIZON_SECONDS = 15 * MINUTE
COORDINATES = ("latitude", "longitude")
# The constant-velocity prior, and its strength as an equivalent number of average examples.
PRIOR_WEIGHTS = (1.0, 0.0, 0.0, 0.0)
PRIOR_EXAMPLES = 0.5


@dataclass(frozen=True)
class NextPositionModel:
    """A linear model over the `drifts` features. The default weights assume constant velocity."""

    weights: tuple[float, ...] = PRIOR_WEIGHTS

    @classmethod
    def fit(cls, examples: DataFrame) -> "NextPositionModel":
        """Fit a ridge regression that shrinks towards the prior, so any sample size works."""
        # A degree of longitude is shorter than one of latitude, so down-weight its errors.
        degree_scales = {"latitude": lit(1.0), "longitude": cos(radians("latitude"))}
        per_coordinate = [
            struct(
                col(f"{name}_drifts").alias("drifts"),
                (col(f"next_{name}") - col(name)).alias("label"),
                (scale**2).alias("weight"),
            )
            for name, scale in degree_scales.items()
        ]
        training_rows = examples.select(inline(array(*per_coordinate)))
        n_features = len(PRIOR_WEIGHTS)
        terms = [*(f"drifts[{index}]" for index in range(n_features)), "label"]
        sum_exprs = (
            f"zeroifnull(sum(weight * {a} * {b}))"
            for a in terms[:n_features]
            for b in terms
        )
        n_rows, *products = training_rows.selectExpr("count(*)", *sum_exprs).first()
        gram, moments = np.hsplit(
            np.reshape(products, (n_features, n_features + 1)), [n_features]
        )
        ridge = (
            PRIOR_EXAMPLES
            * np.trace(gram)
            / n_features
            / max(n_rows, 1)
            * np.eye(n_features)
        )
        weight_delta = np.linalg.lstsq(
            gram + ridge, moments[:, 0] - gram @ PRIOR_WEIGHTS
        )[0]
        return cls(tuple((PRIOR_WEIGHTS + weight_delta).tolist()))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add `predicted_latitude` and `predicted_longitude`."""
        return examples.withColumns(
            {
                f"predicted_{name}": col(name)
                + sum(
                    w * col(f"{name}_drifts")[index]
                    for index, w in enumerate(self.weights)
                )
                for name in COORDINATES
            }
        )


def drifts(coordinate: str, seconds_ahead: Column) -> Column:
    """Build displacement features for a coordinate from the current ping and the two before it.

    The features extrapolate the last velocity, the previous velocity, and the last velocity scaled
    by horizon and by speed, respectively. The scaled terms capture that a longer horizon gives a
    truck more time to turn or stop, and that fast trucks tend to slow down.
    """
    current = current_fix()
    previous = col("previous")
    second_previous = col("second_previous")
    leg = Leg(previous, current)
    previous_leg = Leg(second_previous, previous)
    last_drift = (
        (current[coordinate] - previous[coordinate]) / leg.seconds * seconds_ahead
    )
    previous_drift = (
        (previous[coordinate] - second_previous[coordinate])
        / previous_leg.seconds
        * seconds_ahead
    )
    return array(
        last_drift,
        when(previous_leg.usable(HORIZON_SECONDS), previous_drift).otherwise(
            last_drift
        ),
        last_drift * seconds_ahead / (seconds_ahead + leg.seconds),
        last_drift * leg.kmh / MAX_PLAUSIBLE_SPEED_KMH,
    )


def build_position_examples(pings: DataFrame) -> DataFrame:
    """Build drift features and next-position labels for pings with a usable leg on both sides."""
    has_usable_legs = Leg.arriving().usable(HORIZON_SECONDS) & Leg.leaving().usable(
        HORIZON_SECONDS
    )
    seconds_ahead = seconds_between("event_ts", "next.event_ts")
    return (
        with_neighbour_fixes(pings, second_previous=-2, previous=-1, next=1)
        .filter(has_usable_legs)
        .select(
            *PING_FIELDS,
            col("next.event_ts").alias("next_ts"),
            *(col("next")[name].alias(f"next_{name}") for name in COORDINATES),
            *(
                drifts(name, seconds_ahead).alias(f"{name}_drifts")
                for name in COORDINATES
            ),
        )
    )


def predict_held_out_positions(pings: DataFrame) -> DataFrame:
    """Train on data before the latest ingest day, and predict each next position on that day."""
    split_flags = split_at(holdout_start(pings), "event_ts", col("next_ts"))
    examples = materialize(build_position_examples(pings).select("*", *split_flags))
    model = NextPositionModel.fit(examples.filter("training"))
    return model.predict(examples.filter("held_out")).select(
        "truck_id",
        "event_ts",
        "next_ts",
        *(
            f"{prefix}_{name}"
            for prefix in ("next", "predicted")
            for name in COORDINATES
        ),
    )
