"""Tests for casting and validating raw rows. The invalid values are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from fleetwake.operators.validation import (
    validate_pings,
    conform_to_schema,
    first_failed_rule,
    rejected_pings,
    valid_pings,
)
from fleetwake.schemas import BRONZE, SILVER, TRUCKS
from tests.support import at, create_table_df, collect_sorted_rows

VALID_PING = {
    "truck_id": "V1",
    "latitude": "41.85",
    "longitude": "-87.65",
    "event_ts": "2025-03-03",
}
REJECT_REASON_CASES = [
    ({}, None),
    ({"truck_id": " V1 "}, None),
    ({"truck_id": "\t"}, None),
    ({"truck_id": "   "}, "missing truck_id"),
    ({"truck_id": None, "event_ts": None}, "missing truck_id"),
    ({"event_ts": "2999-01-01T00:00:00Z"}, None),
    ({"event_ts": "2024"}, None),
    ({"event_ts": "2024-02-30"}, "missing or invalid event_ts"),
    ({"event_ts": "1704067200"}, "missing or invalid event_ts"),
    ({"event_ts": "2024-01-01T00:00:00+27:00"}, "missing or invalid event_ts"),
    ({"event_ts": "", "latitude": "999"}, "missing or invalid event_ts"),
    ({"latitude": " 4.15e1 "}, None),
    ({"latitude": "41,5"}, "missing or invalid latitude"),
    ({"latitude": "", "longitude": ""}, "missing or invalid latitude"),
    ({"longitude": "\N{MINUS SIGN}87.65"}, "missing or invalid longitude"),
    ({"latitude": "95", "longitude": None}, "missing or invalid longitude"),
    ({"latitude": "NaN"}, "latitude out of range"),
    ({"latitude": "90.000001", "longitude": "181"}, "latitude out of range"),
    ({"longitude": "-Infinity"}, "longitude out of range"),
    ({"latitude": "-90", "longitude": "180"}, None),
    ({"latitude": "0", "longitude": "0"}, None),
]


def test_reject_reason_is_first_failed_rule(spark):
    raw_df = create_table_df(
        spark,
        BRONZE,
        *(
            tuple((VALID_PING | overrides).values())
            for overrides, _ in REJECT_REASON_CASES
        )
    )
    assert [row._reason for row in validate_pings(raw_df).collect()] == [
        reason for _, reason in REJECT_REASON_CASES
    ]


def test_valid_rows_are_cast_and_rejected_rows_keep_raw_values(spark):
    valid_row = (
        " V1 ",
        "+1.50",
        "2e0",
        "2025-03-03 01:00:00+01:00",
        '{"extra":1}',
        "file",
        at(5),
    )
    invalid_row = (" V2 ", " 95 ", "2e0", "2025-03-03", None, "file", at(5))
    validated_df = validate_pings(
        create_table_df(spark, BRONZE, valid_row, invalid_row)
    )
    assert collect_sorted_rows(valid_pings(validated_df)) == [
        ("V1", 1.5, 2.0, at(), "file", at(5))
    ]
    assert collect_sorted_rows(rejected_pings(validated_df)) == [
        (*invalid_row[:4], "latitude out of range", "file", at(5))
    ]


def test_rule_evaluating_to_null_does_not_reject_row(spark):
    rules = {"unknown": lit(None).cast("boolean"), "odd": col("id") % 2 == 1}
    assert spark.range(2).select(first_failed_rule(rules)).collect() == [
        (None,),
        ("odd",),
    ]


def test_conform_to_schema_reorders_fills_and_drops_columns(spark):
    df = spark.range(1).select(
        "id", lit("Ada").alias("driver"), lit("V1").alias("truck_id")
    )
    assert collect_sorted_rows(conform_to_schema(df, TRUCKS.schema)) == [
        ("V1", *[None] * 5, "Ada", None)
    ]


def test_conform_to_schema_raises_on_null_in_required_column(spark):
    with pytest.raises(PySparkException, match="Required column longitude is null"):
        conform_to_schema(
            create_table_df(spark, BRONZE, ("V1", "1", None, "2025")), SILVER.schema
        ).collect()
