"""Range partitioning of hot keys into ordered slices that can be processed in parallel.

A window over `partitionBy(key)` sends all rows of a key to one task, and a single truck may produce
a third of all pings. To avoid this skew, a sample is used to detect hot keys and choose range
boundaries (cuts), and windows partition by key and slice instead. All other keys stay in slice 0.
The choice of boundaries affects only load balancing, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
)

from fleetwake.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
OVERLAP_COLUMN = "_borrowed"

SLICE_ROWS_CONF_KEY = "spark.fleetwake.sliceRows"
SAMPLES_PER_SLICE = 16
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 500
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 200_000


class Slices:
    """A plan for range partitioning `rows` on `order` within `keys`, all of which must be non-null.

    With no keys, the whole table is one sequence. `reach` is the number of rows on each side of a
    boundary that `assign_overlapping` replicates into the adjacent slice. Planning counts and
    samples the rows, so pass a scan or a materialized table. The slice size grows to keep the count
    within about `MAX_SLICES`, which bounds the sample and all data stored or broadcast per slice.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: str, reach: int = 0
    ):
        if reach > SAMPLES_PER_SLICE // 2:
            raise ValueError(
                f"Slices overlap by at most {SAMPLES_PER_SLICE // 2} rows."
            )
        self.keys = list(keys)
        self.order = order
        self._cuts: DataFrame | None = None
        self._most_cuts = 0

        row_count = rows.count()
        slice_rows = _target_slice_rows(rows, row_count)
        if row_count > slice_rows:
            boundaries = self._find_cuts(rows, slice_rows, reach).toArrow()
            self._most_cuts = max(map(len, boundaries["_cuts"]), default=0)
            if self._most_cuts:
                self._cuts = rows.sparkSession.createDataFrame(boundaries)

    @property
    def any_cut(self) -> bool:
        return self._cuts is not None

    def window(self, *then_by: str) -> WindowSpec:
        """Return a window partitioned by key and slice, ordered by `order` and `then_by`."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            self.order, *then_by
        )

    def assign(self, rows: DataFrame, cut_keys_only: bool = False) -> DataFrame:
        """Add each row's slice number, which increases with `order`."""
        if not self.any_cut:
            return rows.withColumn(SLICE_COLUMN, lit(0))
        return self._search(rows, "inner" if cut_keys_only else "left").drop("_cuts")

    def assign_overlapping(self, rows: DataFrame) -> DataFrame:
        """Like `assign`, but also replicate rows near a boundary into the adjacent slice.

        Replicas are flagged in `OVERLAP_COLUMN`. The overlap spans `reach` sampled rows, so it
        contains at least that many input rows, provided that `order` is unique within a key.
        """
        if not self.any_cut:
            return rows.withColumns({SLICE_COLUMN: lit(0), OVERLAP_COLUMN: lit(False)})
        first_slice = f"if(`{self.order}` < get(_cuts, {SLICE_COLUMN} - 1).until, {SLICE_COLUMN} - 1, {SLICE_COLUMN})"
        last_slice = f"if(`{self.order}` >= get(_cuts, {SLICE_COLUMN}).since, {SLICE_COLUMN} + 1, {SLICE_COLUMN})"
        return (
            self._search(rows, "left")
            .selectExpr(
                "*", f"explode(sequence({first_slice}, {last_slice})) AS _seen_in"
            )
            .withColumn(OVERLAP_COLUMN, expr(f"_seen_in <> {SLICE_COLUMN}"))
            .drop("_cuts", SLICE_COLUMN)
            .withColumnRenamed("_seen_in", SLICE_COLUMN)
        )

    def _find_cuts(self, rows: DataFrame, slice_rows: int, reach: int) -> DataFrame:
        """Return each hot key's sorted boundaries, one per `SAMPLES_PER_SLICE` sampled rows."""
        key_window = Window.partitionBy(*self.keys).orderBy(self.order)
        boundary = struct(
            col(self.order).alias("at"),
            lag(self.order, reach).over(key_window).alias("since"),
            lead(self.order, reach).over(key_window).alias("until"),
        )
        is_boundary = row_number().over(key_window) % SAMPLES_PER_SLICE == 0
        return (
            rows.select(*self.keys, self.order)
            .sample(min(1.0, SAMPLES_PER_SLICE / slice_rows), seed=0)
            .select(*self.keys, boundary.alias("cut"), is_boundary.alias("fills_slice"))
            .filter(col("fills_slice") & col("cut.until").isNotNull())
            .groupBy(*self.keys)
            .agg(sort_array(collect_set("cut")).alias("_cuts"))
        )

    def _search(self, rows: DataFrame, join_type: str) -> DataFrame:
        """Count boundaries at or before each row with a binary search unrolled into projections."""
        if self.keys:
            rows = rows.join(broadcast(self._cuts), self.keys, join_type)
        else:
            rows = rows.withColumn("_cuts", self._cuts.scalar())
        rows = rows.withColumn(SLICE_COLUMN, lit(0))
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_slice = f"{SLICE_COLUMN} + {2**bit}"
            boundary_reached = f"get(_cuts, {candidate_slice} - 1).at <= `{self.order}`"
            rows = rows.withColumn(
                SLICE_COLUMN,
                expr(f"if({boundary_reached}, {candidate_slice}, {SLICE_COLUMN})"),
            )
        return rows


def _target_slice_rows(rows: DataFrame, row_count: int) -> int:
    """Return the target slice size: the session setting, or a fraction of a shuffle partition."""
    spark = rows.sparkSession
    default_size = row_count // (SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    default_size = min(max(default_size, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
    target_size = spark.conf.get(SLICE_ROWS_CONF_KEY, None) or default_size
    return max(int(target_size), row_count // MAX_SLICES)
