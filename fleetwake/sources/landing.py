"""Lossless ingestion of newline-delimited JSON files from the landing zone as raw rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    map_filter,
    octet_length,
    replace,
    struct,
    to_json,
    when,
)

from fleetwake.functions.text import (
    decode_path,
    to_finite_double,
    has_extreme_number,
    json_field,
    json_fields,
    parse_json_strict,
    quote_extreme_numbers,
    unquote_extreme_numbers,
)
from fleetwake.sources.replay import restore_archived_file_name
from fleetwake.sources.streams import BatchCap, create_file_stream_reader

CORRUPT_RECORD = "_corrupt_record"


def stream_lines(
    spark: SparkSession, source_dir: str, batch_cap: BatchCap | None = None
) -> DataFrame:
    """Stream each file under `source_dir` once, as `line` and `_source_file` columns."""
    lines = create_file_stream_reader(spark, batch_cap).text(source_dir)
    return lines.select(
        col("value").alias("line"),
        restore_archived_file_name(decode_path(col("_metadata.file_path"))).alias(
            "_source_file"
        ),
    )


def parse_lines(lines: DataFrame, declared_fields: Sequence[str]) -> DataFrame:
    """Parse the `line` column into `declared_fields` as strings, plus `_rescued_data`.

    Undeclared fields are rescued as a JSON object, so a device that starts sending a new field
    never changes the table schema. A line that is not a JSON object is rescued in full as a
    corrupt record. Blank lines are dropped. Other columns pass through.
    """
    line = col("line")
    record = col("_record")
    undeclared = col("_undeclared")
    # Fast path: most lines have too few commas to contain extra fields, so skip extracting them.
    non_null_count = sum(col(name).isNotNull().cast("int") for name in declared_fields)
    may_have_extra_fields = (
        octet_length(line) - octet_length(replace(line, lit(","))) >= non_null_count
    )
    extra_fields = map_filter(
        json_fields(record), lambda name, _: ~name.isin(*declared_fields)
    )
    rescued = when(undeclared.isNull(), to_json(struct(line.alias(CORRUPT_RECORD))))

    def apply_if_extreme(transform: Callable[[Column], Column], text: Column) -> Column:
        return when(col("_extreme"), transform(text)).otherwise(text)

    return (
        lines.filter(btrim(line, lit(" \t")) != "")
        .withColumn("_extreme", has_extreme_number(line))
        .withColumn("_text", apply_if_extreme(quote_extreme_numbers, line))
        .withColumn("_record", parse_json_strict(col("_text")))
        .withColumns({name: json_field(record, name) for name in declared_fields})
        .withColumn(
            "_undeclared",
            when(may_have_extra_fields, to_json(extra_fields)).otherwise("{}"),
        )
        .withColumn(
            "_undeclared", apply_if_extreme(unquote_extreme_numbers, undeclared)
        )
        .select(
            *(
                apply_if_extreme(unquote_extreme_numbers, col(name)).alias(name)
                for name in declared_fields
            ),
            rescued.when(undeclared != "{}", undeclared).alias("_rescued_data"),
            *(name for name in lines.columns if name != "line"),
        )
    )


def extract_rescued_number(field: str) -> Column:
    """Return a top-level `_rescued_data` field, quoted or not, as a finite double, or else null."""
    return to_finite_double(json_field(parse_json_strict(col("_rescued_data")), field))
