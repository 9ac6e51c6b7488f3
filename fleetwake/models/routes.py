"""Cluster trips between yards and sites into recurring routes, and flag route deviations.

A trip's path is the set of grid cells it passes through, reduced to a MinHash signature. The
fraction of matching hashes in two signatures estimates the Jaccard similarity of their paths. Full
paths are never collected, and each trip is compared only with the few medoids for its endpoints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from fleetwake.functions.geo import grid_cell
from fleetwake.operators.boxes import PLACE_KINDS, BoxGridIndex
from fleetwake.operators.ordered import aggregate_runs, with_neighbours
from fleetwake.operators.tracks import FIX_COLUMNS, MAX_LEG_SECONDS, Leg
from fleetwake.schemas import PING_FIELDS
from fleetwake.session import materialize

ENDPOINT_COLUMNS = ["from_id", "to_id"]
CELLS_PER_DEGREE = 25
STEP_KM = 1
SIGNATURE_SIZE = 24


def extract_trips(pings: DataFrame, geofences: DataFrame) -> DataFrame:
    """Extract continuous trips from one yard or site to another, each with a path `signature`."""
    pings_with_place = materialize(
        BoxGridIndex(geofences, *PLACE_KINDS).with_place(pings.select(*PING_FIELDS))
    )
    leg = Leg.arriving()
    previous_place = col("previous.place")
    place = col("place")
    legs = (
        with_neighbours(
            pings_with_place,
            ["truck_id"],
            "event_ts",
            [*FIX_COLUMNS, "place"],
            previous=-1,
        )
        .filter(~(previous_place == place).eqNullSafe(True))
        .withColumn("km", when(leg.usable(), leg.km))
    )
    # Pings are kilometres apart, so interpolate along each leg to find the cells between them.
    # A leg to or from a bad GPS fix has a null `km`, and gets a single step that adds no cell.
    n_steps = greatest(ceil(col("km") / STEP_KM), lit(1))
    fraction = col("step") / n_steps
    cell = [
        grid_cell(
            col(name) + (col("previous")[name] - col(name)) * fraction, CELLS_PER_DEGREE
        )
        for name in ("latitude", "longitude")
    ]
    interpolated = legs.withColumn(
        "step", explode(sequence(lit(0), n_steps - 1))
    ).withColumn("cell", when(col("km").isNotNull(), xxhash64(*cell)))
    minhash_aggs = {
        f"hash_{index}": (F.min, expr(f"if(cell IS NULL, NULL, hash(cell, {index}))"))
        for index in range(SIGNATURE_SIZE)
    }
    trips = aggregate_runs(
        interpolated,
        ["truck_id"],
        "event_ts",
        starts=previous_place.isNotNull() | col("previous.event_ts").isNull(),
        start_ts=(F.min, "previous.event_ts"),
        end_ts=(F.max, "event_ts"),
        from_id=(F.max, previous_place),
        to_id=(F.max, place),
        distance_km=(F.sum, col("km") / n_steps),
        longest_leg=(F.max, leg.seconds),
        **minhash_aggs,
    )
    is_complete = (col("longest_leg") <= MAX_LEG_SECONDS) & col(
        "distance_km"
    ).isNotNull()
    return trips.filter(is_complete & (col("from_id") != col("to_id"))).select(
        "truck_id",
        "start_ts",
        "end_ts",
        *ENDPOINT_COLUMNS,
        "distance_km",
        array(*minhash_aggs).alias("signature"),
    )


def assign_routes(
    trips: DataFrame,
    min_similarity: float = 0.5,
    min_trips: int = 3,
    min_share: float = 0.15,
) -> DataFrame:
    """Assign each trip the most similar route for its endpoints, and flag deviations in `strays`.

    For each endpoint pair, the medoid trip defines route 1, and similar trips are assigned to it.
    The medoid of the remaining trips defines route 2, and so on while a route covers at least
    `min_trips` and `min_share` of the pair's trips. If no route qualifies, `route_no` is null.
    """
    trips = materialize(trips)
    trip_counts = trips.groupBy(*ENDPOINT_COLUMNS).agg(count("*").alias("all_trips"))
    null_match = lit(None).cast(
        "struct<similarity: double, route_no: int, route_trips: bigint>"
    )
    trips = materialize(
        trips.join(trip_counts, ENDPOINT_COLUMNS).withColumn("match", null_match)
    )
    min_support = greatest(lit(min_trips), col("all_trips") * min_share)
    is_on_route = (col("match.similarity") >= min_similarity).eqNullSafe(True)

    remaining_trips = trips.filter(col("all_trips") >= min_trips)
    route_no = 1
    while True:
        routes = materialize(
            remaining_trips.join(_find_medoids(remaining_trips), ENDPOINT_COLUMNS)
            .groupBy(*ENDPOINT_COLUMNS, "all_trips", "typical")
            .agg(
                count_if(_signature_similarity() >= min_similarity).alias("route_trips")
            )
            .filter(col("route_trips") >= min_support)
            .drop("all_trips")
        )
        if routes.isEmpty():
            break
        match = struct(
            _signature_similarity().alias("similarity"),
            lit(route_no).alias("route_no"),
            "route_trips",
        )
        is_candidate = ~is_on_route & col("typical").isNotNull()
        trips = materialize(
            trips.join(routes, ENDPOINT_COLUMNS, "left")
            .withColumn("match", greatest("match", when(is_candidate, match)))
            .select(*trips.columns)
        )
        remaining_trips = trips.filter(~is_on_route).join(
            routes, ENDPOINT_COLUMNS, "left_semi"
        )
        route_no = route_no + 1

    return trips.select(
        "truck_id",
        "start_ts",
        "end_ts",
        *ENDPOINT_COLUMNS,
        "distance_km",
        "match.route_no",
        "match.route_trips",
        "match.similarity",
        (col("match").isNotNull() & ~is_on_route).alias("strays"),
    )


def _find_medoids(trips: DataFrame) -> DataFrame:
    """Return the signature with the highest total similarity to the others, per endpoint pair.

    Summing the frequencies of a signature's hashes gives that total without pairwise comparisons.
    """
    trip_key = ["truck_id", "start_ts"]
    hashes = trips.select(
        *ENDPOINT_COLUMNS, *trip_key, explode("signature").alias("hash")
    )
    hash_counts = hashes.groupBy(*ENDPOINT_COLUMNS, "hash").count()
    medoids = (
        hashes.join(hash_counts, [*ENDPOINT_COLUMNS, "hash"])
        .groupBy(*ENDPOINT_COLUMNS, *trip_key)
        .agg(F.sum("count").alias("agreement"))
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.max(struct("agreement", *trip_key)).alias("founder"))
        .select("founder.*")
    )
    medoid_signature = col("signature").alias("typical")
    return trips.join(medoids, trip_key, "left_semi").select(
        *ENDPOINT_COLUMNS, medoid_signature
    )


def _signature_similarity() -> Column:
    return size(array_intersect("signature", "typical")) / SIGNATURE_SIZE
