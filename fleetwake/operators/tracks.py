"""Operations on each truck's time-ordered pings and the legs between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide

from fleetwake.functions.geo import distance_km, in_main_yard
from fleetwake.functions.times import HOUR, MINUTE, seconds_between
from fleetwake.operators.dedupe import latest_per_key
from fleetwake.operators.ordered import with_neighbours
from fleetwake.schemas import ATTRIBUTES, PING_FIELDS

FIX_COLUMNS = ["latitude", "longitude", "event_ts"]

MAX_LEG_SECONDS = 30 * MINUTE
MAX_PLAUSIBLE_SPEED_KMH = 200
MOVING_THRESHOLD_KMH = 5


def get_latest_pings(pings: DataFrame) -> DataFrame:
    """Return each truck's latest ping by event time, even if it is future-dated."""
    return latest_per_key(pings.select(*PING_FIELDS), ["truck_id"], "event_ts")


def current_positions(pings: DataFrame, trucks: DataFrame) -> DataFrame:
    """Return each truck's latest ping with its attributes (null if unmatched) and main yard flag.

    Pings are aggregated first, so the join sees one row per truck. Spark broadcasts the dimension
    if it is small enough and uses a shuffle join otherwise.
    """
    return (
        get_latest_pings(pings)
        .join(trucks.select("truck_id", *ATTRIBUTES), "truck_id", "left")
        .withColumn("in_geofence", in_main_yard())
    )


def latest_ingest_time(pings: DataFrame) -> Column:
    """Return the latest ingestion time, an as-of time that does not depend on tracker clocks."""
    return pings.select(F.max("_ingested_at")).scalar()


def with_neighbour_fixes(pings: DataFrame, **offsets: int) -> DataFrame:
    """Add the same truck's GPS fix at each row offset, such as `previous=-1`."""
    return with_neighbours(
        pings.select(*PING_FIELDS), ["truck_id"], "event_ts", FIX_COLUMNS, **offsets
    )


def current_fix() -> Column:
    """Return the current row's position and time, with the same schema as its neighbour fixes."""
    return struct(*FIX_COLUMNS)


class Leg:
    """The segment between two GPS fixes. All metrics are null if either fix is missing."""

    def __init__(self, start: Column, end: Column):
        self.km = distance_km(start, end)
        self.seconds = seconds_between(start["event_ts"], end["event_ts"])
        self.kmh = try_divide(self.km, self.seconds / HOUR)

    @classmethod
    def arriving(cls) -> "Leg":
        return cls(col("previous"), current_fix())

    @classmethod
    def leaving(cls) -> "Leg":
        return cls(current_fix(), col("next"))

    def usable(self, max_seconds: int = MAX_LEG_SECONDS) -> Column:
        """Check that the leg is not a reporting gap and has a plausible speed."""
        return (self.seconds <= max_seconds) & (self.kmh <= MAX_PLAUSIBLE_SPEED_KMH)

    def moving(self) -> Column:
        return self.kmh >= MOVING_THRESHOLD_KMH

    def impossible(self) -> Column:
        """Check for an implausible speed over a distance too large to be GPS jitter."""
        return (self.km > 1) & (self.kmh > MAX_PLAUSIBLE_SPEED_KMH)
