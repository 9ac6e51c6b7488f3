"""Location reports: geofence visits, site-to-site flows, ping density and stop hotspots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from fleetwake.functions.geo import Box, grid_cell
from fleetwake.functions.times import HOUR, MINUTE, seconds_between
from fleetwake.operators.boxes import (
    PLACE_KINDS,
    BoxGridIndex,
    box_centres,
    filter_valid_boxes,
)
from fleetwake.operators.components import connected_components
from fleetwake.operators.joins import join_dimension
from fleetwake.operators.nearest import nearest
from fleetwake.operators.ordered import (
    aggregate_runs,
    exact_percentiles,
    with_neighbours,
    with_preceding_aggregates,
)
from fleetwake.operators.tracks import (
    Leg,
    with_neighbour_fixes,
    latest_ingest_time,
    get_latest_pings,
)
from fleetwake.schemas import PING_FIELDS
from fleetwake.session import materialize

HOTSPOT_CELLS_PER_DEGREE = 1000


def get_geofence_membership(pings: DataFrame, geofences: DataFrame) -> DataFrame:
    """Return every geofence that contains each truck's latest position.

    A truck outside all geofences gets one row with null geofence columns.
    """
    matches = BoxGridIndex(geofences).matches(get_latest_pings(pings), "left")
    labels = geofences.select("geofence_id", "fence_name", "kind")
    return join_dimension(matches, labels, "geofence_id").select(
        *PING_FIELDS, *labels.columns
    )


def find_nearest_trucks(
    pings: DataFrame, geofences: DataFrame, k: int = 3, max_age_hours: int = 24
) -> DataFrame:
    """Find the `k` trucks nearest to each delivery site's centre, among those with a recent ping."""
    age_seconds = F.abs(seconds_between("event_ts", latest_ingest_time(pings)))
    recent_positions = get_latest_pings(pings).filter(
        age_seconds <= max_age_hours * HOUR
    )
    sites = box_centres(filter_valid_boxes(geofences, "site"))
    matches = nearest(sites, "geofence_id", recent_positions, "truck_id", k)
    return matches.withColumnRenamed("distance", "distance_km")


def build_density_grid(
    pings: DataFrame, cells_per_degree: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Count pings and distinct trucks per grid cell at each resolution."""
    resolution = col("cells_per_degree")
    return (
        pings.withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            resolution,
            grid_cell("latitude", resolution).alias("lat_cell"),
            grid_cell("longitude", resolution).alias("lon_cell"),
        )
        .agg(count("*").alias("pings"), count_distinct("truck_id").alias("trucks"))
    )


def find_coverage_gaps(
    pings: DataFrame,
    cells_per_degree: int = 10,
    dropout_minutes: int = 15,
    max_drive_minutes: int = 270,
) -> DataFrame:
    """Find the grid cells where trucks lose signal, with the dropout rate for each.

    A dropout is a leg longer than `dropout_minutes` during which the truck kept driving: it was
    moving on both adjacent legs, maintained at least half their mean speed, and the gap did not
    exceed `max_drive_minutes`, the longest plausible drive without a break. Each dropout is
    attributed to the cell of the last ping before the gap and included in that cell's `legs`.
    """
    leg, seconds = Leg.leaving(), col("seconds")
    previous_leg = Leg.arriving()
    next_leg = Leg(col("next"), col("second_next"))
    in_transit = (
        previous_leg.usable()
        & previous_leg.moving()
        & next_leg.usable()
        & next_leg.moving()
    )
    maintained_speed = leg.kmh >= (previous_leg.kmh + next_leg.kmh) / 4
    is_dropout = seconds > dropout_minutes * MINUTE
    return (
        with_neighbour_fixes(pings, previous=-1, next=1, second_next=2)
        .withColumn("seconds", leg.seconds)
        .filter(leg.moving() & leg.usable(max_drive_minutes * MINUTE))
        .filter(~is_dropout | (in_transit & maintained_speed))
        .groupBy(
            grid_cell("latitude", cells_per_degree).alias("lat_cell"),
            grid_cell("longitude", cells_per_degree).alias("lon_cell"),
        )
        .agg(
            count("*").alias("legs"),
            count_if(is_dropout).alias("dropouts"),
            count_distinct(when(is_dropout, col("truck_id"))).alias("trucks"),
            F.sum(when(is_dropout, seconds)).alias("lost_seconds"),
            (count_if(is_dropout) / count("*")).alias("dropout_share"),
        )
        .filter(col("dropouts") > 0)
    )


def visits(pings: DataFrame, geofences: DataFrame, *kinds: str) -> DataFrame:
    """Group a truck's consecutive pings in a geofence into visits, optionally limited to `kinds`."""
    geofence_visits = aggregate_runs(
        _join_pings_to_geofences(pings, BoxGridIndex(geofences, *kinds)),
        ["truck_id", "geofence_id"],
        "event_ts",
        starts=col("enters"),
        entered_ts=(F.min, "event_ts"),
        last_inside_ts=(F.max, "event_ts"),
        left_ts=(F.max, "left_ts"),
        pings=(F.sum, lit(1)),
    )
    return geofence_visits.withColumn(
        "dwell_seconds", seconds_between("entered_ts", "last_inside_ts")
    )


def compute_peak_occupancy(pings: DataFrame, geofences: DataFrame) -> DataFrame:
    """Compute each geofence's peak occupancy, when it was first reached, and its final occupancy.

    Occupancy is the running sum of entries and exits, netted per timestamp.
    """
    crossings = array(
        struct(
            when(col("enters"), col("event_ts")).alias("at"), lit(1).alias("change")
        ),
        struct(col("left_ts").alias("at"), lit(-1).alias("change")),
    )
    net_changes = materialize(
        _join_pings_to_geofences(pings, BoxGridIndex(geofences))
        .select("geofence_id", inline(crossings))
        .filter(col("at").isNotNull())
        .groupBy("geofence_id", "at")
        .agg(F.sum("change").alias("change"))
    )
    occupancy = zeroifnull("before") + col("change")
    peaks = (
        with_preceding_aggregates(
            net_changes, ["geofence_id"], "at", before=(F.sum, "change")
        )
        .groupBy("geofence_id")
        .agg(
            F.max(occupancy).alias("peak_trucks"),
            F.min(struct(-occupancy, "at"))["at"].alias("peak_ts"),
            F.sum("change").alias("final_trucks"),
        )
    )
    return (
        geofences.select("geofence_id")
        .join(peaks, "geofence_id", "left")
        .fillna(0, ["peak_trucks", "final_trucks"])
    )


def moves(pings: DataFrame, geofences: DataFrame) -> DataFrame:
    """Return each truck's moves from its last ping in one yard or site to its first in another."""
    matched_pings = materialize(
        BoxGridIndex(geofences, *PLACE_KINDS)
        .with_place(pings.select(*PING_FIELDS))
        .filter(col("place").isNotNull())
        .select("truck_id", "event_ts", "place")
    )
    return (
        with_neighbours(
            matched_pings, ["truck_id"], "event_ts", ["event_ts", "place"], previous=-1
        )
        .filter(col("previous.place") != col("place"))
        .select(
            "truck_id",
            col("previous.place").alias("from_id"),
            col("place").alias("to_id"),
            col("previous.event_ts").alias("start_ts"),
            col("event_ts").alias("end_ts"),
        )
    )


def compute_site_flows(pings: DataFrame, geofences: DataFrame) -> DataFrame:
    """Compute moves, distinct trucks and median travel time per origin-destination pair."""
    route_keys = ["from_id", "to_id"]
    travel_times = materialize(
        moves(pings, geofences).select(
            *route_keys,
            "truck_id",
            seconds_between("start_ts", "end_ts").alias("seconds")
        )
    )
    counts = travel_times.groupBy(*route_keys).agg(
        count("*").alias("moves"), count_distinct("truck_id").alias("trucks")
    )
    return counts.join(
        exact_percentiles(travel_times, route_keys, "seconds", {"median_seconds": 50}),
        route_keys,
    )


def find_stop_hotspots(
    pings: DataFrame, geofences: DataFrame, min_cell_pings: int = 5
) -> DataFrame:
    """Find clusters of adjacent grid cells with at least `min_cell_pings` stationary pings each.

    A hotspot is identified by its minimum cell. `uncovered_pings` counts the pings outside every
    existing yard and site.
    """
    leg, cell = Leg.leaving(), col("cell")
    stationary_pings = with_neighbour_fixes(pings, next=1).filter(
        leg.usable() & ~leg.moving()
    )
    ping_cell = _cell(
        grid_cell("latitude", HOTSPOT_CELLS_PER_DEGREE),
        grid_cell("longitude", HOTSPOT_CELLS_PER_DEGREE),
    )
    cell_truck_totals = materialize(
        BoxGridIndex(geofences, *PLACE_KINDS)
        .with_place(stationary_pings)
        .groupBy(ping_cell.alias("cell"), "truck_id")
        .agg(
            count("*").alias("pings"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
            count_if(col("place").isNull()).alias("uncovered"),
        )
    )
    cell_counts = cell_truck_totals.groupBy(cell).agg(F.sum("pings").alias("pings"))
    hotspots = _label_connected_components(
        cell_counts.filter(col("pings") >= min_cell_pings).select(cell)
    )
    return (
        cell_truck_totals.join(hotspots, "cell")
        .groupBy("hotspot.lat_cell", "hotspot.lon_cell")
        .agg(
            count_distinct(cell).alias("cells"),
            F.sum("pings").alias("pings"),
            count_distinct("truck_id").alias("trucks"),
            (F.sum("latitudes") / F.sum("pings")).alias("latitude"),
            (F.sum("longitudes") / F.sum("pings")).alias("longitude"),
            F.sum("uncovered").alias("uncovered_pings"),
        )
    )


def _join_pings_to_geofences(pings: DataFrame, grid_index: BoxGridIndex) -> DataFrame:
    """Join pings to the geofences that contain them.

    `enters` flags the first ping of a visit, and `left_ts` is set if the next ping is outside.
    """
    box = Box.of(col("box"))
    return grid_index.matches(
        with_neighbour_fixes(pings, previous=-1, next=1)
    ).withColumns(
        {
            "enters": ~box.holds(col("previous")).eqNullSafe(True),
            "left_ts": when(~box.holds(col("next")), col("next.event_ts")),
        }
    )


def _cell(lat_cell: Column, lon_cell: Column) -> Column:
    return struct(lat_cell.alias("lat_cell"), lon_cell.alias("lon_cell"))


def _label_connected_components(cells: DataFrame) -> DataFrame:
    """Add `hotspot`: the minimum cell of each component, connected by shared sides or corners."""
    lat_cell = col("cell.lat_cell")
    lon_cell = col("cell.lon_cell")
    forward_neighbours = [
        _cell(lat_cell + d_lat, lon_cell + d_lon)
        for d_lat, d_lon in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = cells.select(
        col("cell").alias("from"), explode(array(*forward_neighbours)).alias("cell")
    )
    components = connected_components(
        edges.join(cells, "cell", "left_semi"), "from", "cell"
    )
    return cells.join(components, col("cell") == col("node"), "left").select(
        "cell", coalesce("component", "cell").alias("hotspot")
    )
