"""Schemas for an environment's tables and input datasets."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class Partitioning:
    """A layout partitioned by `value`, a SQL expression over `column`, and sorted by `column`.

    Lookups on that column can then prune partitions and skip most of the remaining row groups.
    """

    column: str
    name: str
    data_type: DataType
    value: str

    @classmethod
    def by_day(cls, column: str) -> "Partitioning":
        return cls(column, "day", DateType(), f"to_date(`{column}`)")

    @classmethod
    def by_hash(cls, column: str, buckets: int) -> "Partitioning":
        return cls(column, "bucket", INT, f"pmod(hash(`{column}`), {buckets})")


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table. `required` columns are non-nullable."""

    name: str
    columns: dict[str, DataType]
    comment: str
    required: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, data_type, nullable=name not in self.required)
                for name, data_type in self.columns.items()
            ]
        )


RAW_PING_FIELDS = {
    "truck_id": STRING,
    "latitude": STRING,
    "longitude": STRING,
    "event_ts": STRING,
}
PING_FIELDS = {
    "truck_id": STRING,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "event_ts": TIMESTAMP,
}
LINEAGE_FIELDS = {"_source_file": STRING, "_ingested_at": TIMESTAMP}
ATTRIBUTES = {
    "make": STRING,
    "model": STRING,
    "capacity_lbs": INT,
    "home_depot": STRING,
    "region": STRING,
    "driver": STRING,
}

# Deduplication keys: one ping per truck and timestamp, one reject per raw record and source file.
PING_KEY = ["truck_id", "event_ts"]
REJECT_KEY = [*RAW_PING_FIELDS, "_source_file"]

BRONZE = TableSpec(
    "bronze_pings",
    {**RAW_PING_FIELDS, "_rescued_data": STRING, **LINEAGE_FIELDS},
    "Every landed line as raw text, bad and repeated ones included.",
)
SILVER = TableSpec(
    "silver_pings",
    {**PING_FIELDS, **LINEAGE_FIELDS, "_processed_at": TIMESTAMP},
    "Valid, typed pings: one row per truck and instant.",
    required=tuple(PING_FIELDS),
    partitioning=Partitioning.by_day("event_ts"),
)
QUARANTINE = TableSpec(
    "silver_pings_quarantine",
    {
        **RAW_PING_FIELDS,
        "_reason": STRING,
        **LINEAGE_FIELDS,
        "_quarantined_at": TIMESTAMP,
    },
    "Rejected pings as they landed, with the first rule that each one fails.",
    partitioning=Partitioning.by_hash("_source_file", buckets=8),
)
TRUCKS = TableSpec(
    "truck_details",
    {"truck_id": STRING, **ATTRIBUTES, "_updated_at": TIMESTAMP},
    "The present vehicle, depot and driver of each truck.",
    required=("truck_id",),
)
GOLD = TableSpec(
    "gold_truck_current_position",
    {**PING_FIELDS, **ATTRIBUTES, "_updated_at": TIMESTAMP},
    "The newest position of each truck, with the details it had when that ping was processed.",
    required=("truck_id",),
)

# Control tables that record repair decisions. Each is created by the first repair that needs it.
VOIDED_LOADS = TableSpec(
    "voided_loads",
    {"voided_file": STRING, "voided_from": TIMESTAMP},
    "Files whose pings were rolled back, with the first ingest of each that no longer counts.",
)
OVERRULED_PINGS = TableSpec(
    "overruled_pings",
    {"truck_id": STRING, "event_ts": TIMESTAMP},
    "Silver pings with a wrong clock, which must never become a truck's position.",
)
ADDED_RULES = TableSpec(
    "added_rules",
    {"rule_no": INT, "reason": STRING, "fails_if": STRING},
    "Validation rules that apply after the built-in ones, as SQL conditions.",
)

ROSTER = TableSpec(
    "truck_roster",
    {"truck_id": STRING, **ATTRIBUTES},
    "A fresh listing of trucks to merge into the dimension.",
)
ROSTER_EDITS = TableSpec(
    "roster_updates",
    {"update_id": BIGINT, "truck_id": STRING, **ATTRIBUTES, "changed_at": TIMESTAMP},
    "Single edits to trucks, each holding the whole row after the edit.",
)
LANDED_LINES = TableSpec(
    "landing_lines",
    {
        "source_file": STRING,
        "line_no": BIGINT,
        "landed_at": TIMESTAMP,
        "line_text": STRING,
    },
    "An archive of landed files, one row per line.",
)
GEOFENCES = TableSpec(
    "geofences",
    {
        "geofence_id": BIGINT,
        "fence_name": STRING,
        "kind": STRING,
        "min_lat": DOUBLE,
        "max_lat": DOUBLE,
        "min_lon": DOUBLE,
        "max_lon": DOUBLE,
    },
    "Named boxes around yards, delivery sites and districts.",
)
