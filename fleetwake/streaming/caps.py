"""Process a backlog of stored rows in steps of bounded size.

Spark's built-in rate limits split batches between Parquet files in write order, so a later report
of a ping could be cleaned before an earlier one. Here the stream is only used to discover new
files. Their rows are then processed in order of ingestion time and source file, which matches the
precedence of reports, so results do not depend on the cap.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fleetwake.functions.text import decode_path
from fleetwake.operators.ordered import with_preceding_aggregates
from fleetwake.session import materialize
from fleetwake.sources.files import Location
from fleetwake.sources.streams import BatchCap


def select_file_refs(stream_df: DataFrame) -> DataFrame:
    """Select the `arrival` key, file path and file size for each row of a Parquet stream."""
    return stream_df.select(
        _arrival_key().alias("arrival"), "_metadata.file_path", "_metadata.file_size"
    )


def iter_capped_steps(
    file_refs_df: DataFrame, schema: StructType, cap: BatchCap, commit_dir: Location
) -> Iterator[tuple[int, DataFrame]]:
    """Split one micro-batch from `select_file_refs` into steps, yielding (step number, rows).

    Each step is committed to `commit_dir` when the next is requested, and is skipped on restart.
    """
    reader = file_refs_df.sparkSession.read.schema(schema)
    for step in _plan_steps(file_refs_df, cap).orderBy("number").toLocalIterator():
        commit_marker = (
            commit_dir
            / f"{step.number}-of-{cap.max_files or 0}-files-{cap.max_bytes or 0}-bytes"
        )
        if not commit_marker.exists():
            lower, upper = (
                _arrival_key(*map(lit, bound)) for bound in (step.first, step.last)
            )
            yield step.number, reader.parquet(*step.paths).filter(
                _arrival_key().between(lower, upper)
            )
            commit_marker.make_folder()


def _plan_steps(file_refs_df: DataFrame, cap: BatchCap) -> DataFrame:
    """Compute each step's `first` and `last` arrival keys and the file `paths` to read."""
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy("file_path"))
    arrivals_df = materialize(
        file_refs_df.groupBy(*file_refs_df.columns)
        .count()
        .withColumn("bytes", ceil(col("file_size") * row_fraction))
        .groupBy("arrival")
        .agg(F.sum("bytes").alias("bytes"), collect_set("file_path").alias("paths"))
    )
    size = lit(1) if cap.max_files else col("bytes")
    step_number = floor(zeroifnull("before") / (cap.max_files or cap.max_bytes))
    return (
        with_preceding_aggregates(arrivals_df, [], "arrival", before=(F.sum, size))
        .select(step_number.alias("number"), "arrival", explode("paths").alias("path"))
        .groupBy("number")
        .agg(
            F.min("arrival").alias("first"),
            F.max("arrival").alias("last"),
            collect_set(decode_path(col("path"))).alias("paths"),
        )
    )


def _arrival_key(
    micros: Column | None = None, source_file: Column | None = None
) -> Column:
    """Build an (ingestion time, source file) sort key, defaulting to the row's lineage columns."""
    micros = unix_micros("_ingested_at") if micros is None else micros
    source_file = col("_source_file") if source_file is None else source_file
    return struct(
        micros.cast("bigint").alias("micros"), source_file.cast("string").alias("file")
    )
