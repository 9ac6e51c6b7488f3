"""Versioned Parquet tables that support appends and overwrites with concurrent readers.

Plain Parquet has neither MERGE nor UPDATE, and Spark cannot overwrite a directory it is reading.
Each table is therefore stored as numbered versions, and the latest committed one is current:

    truck_details/_declared/0008.json     table comment and eight-column schema
    truck_details/v00000000/part-....parquet
    truck_details/v00000001/...           written by `replace`
    truck_details/v00000002/origin=1/...  the same rows with backfilled values, written by `restate`

Each table supports only one writer at a time.
"""

import json
import secrets
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, regexp_extract
from pyspark.sql.types import StructField, StructType

from fleetwake.operators.validation import conform_to_schema
from fleetwake.schemas import TableSpec
from fleetwake.sources.files import Location
from fleetwake.sources.streams import stream_parquet


class Table:
    """A versioned table, registered in the catalog as `database.name` if `database` is given.

    `keep_versions` limits how many versions written by this instance are retained, so that a
    long-running stream does not fill the disk; None retains all of them. Versions from earlier runs
    are never removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: Location,
        spec: TableSpec,
        database: str | None = None,
        keep_versions: int | None = 20,
    ):
        self.spark = spark
        self.spec = spec
        self.database = database
        self.keep_versions = keep_versions
        self._parent = parent
        self._home = parent / spec.name
        self._written: deque[Location] = deque()

    def create(self) -> "Table":
        """Create an empty table from the spec if it does not already exist."""
        if not self._declaration():
            for path in (
                self._folder(0),
                self._home / "_declared",
                self._home / "_staging",
            ):
                path.make_folder()
            self._declare(self.spec.schema)
        self._publish()
        return self

    def add_column(self, field: StructField) -> None:
        """Append a nullable column if missing. No data is rewritten; existing rows read null."""
        schema = self.schema
        if field.name not in schema.names:
            self._declare(schema.add(field.name, field.dataType, True, field.metadata))
            self._publish()

    @property
    def sql_name(self) -> str:
        if not self.database:
            raise ValueError(
                f"To name {self.spec.name} in SQL, give its environment a database."
            )
        return f"`{self.database}`.`{self.spec.name}`"

    @property
    def schema(self) -> StructType:
        schema_file = self._declaration()
        if not schema_file:
            raise FileNotFoundError(
                f"There is no table at {self._home}; set it up first."
            )
        return StructType.fromJson(json.loads(schema_file.read_text())["schema"])

    @property
    def version(self) -> int:
        """The latest committed version."""
        committed_dirs = filter(_is_committed, self._versions())
        return next(map(_parse_version, committed_dirs), 0)

    @property
    def origin(self) -> int:
        """The base version if restated, else the current one. Streams are valid until it changes."""
        version = self.version
        origin_dir = next(self._folder(version).glob("origin=*"), None)
        return int(origin_dir.name.removeprefix("origin=")) if origin_dir else version

    @property
    def location(self) -> Location:
        return self._folder(self.version)

    def has_files(self) -> bool:
        return any(self.location.glob("[^_.]*"))

    def superseded(self) -> list[Location]:
        """Return the directories of older versions, which only in-flight readers still need."""
        current_version = self.version
        return [
            path for path in self._versions() if _parse_version(path) < current_version
        ]

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._read([self.location])

    def read_versions(self) -> DataFrame:
        """Read all committed versions still on disk, adding a `version` column."""
        version = regexp_extract("_metadata.file_path", r".*/v(\d+)/", 1)
        committed_dirs = filter(_is_committed, self._versions())
        return self._read(committed_dirs).withColumn("version", version.cast("int"))

    def read_loads(self) -> DataFrame:
        """Read the table with the name of the `load` that appended each row, or '' if none."""
        load = regexp_extract("_metadata.file_path", "/load=([^/]+)/[^/]+$", 1)
        return self.read().withColumn("load", load)

    def stream(self, checkpoint: Location | None = None) -> DataFrame:
        """Stream existing rows and later appends exactly once for the query using `checkpoint`.

        A stream started before a `restate` finishes the original files and skips the copies.
        """
        start_version = current_version = self.version
        if checkpoint and (origin := self.origin) < current_version:
            if not checkpoint.exists():
                (checkpoint / f"since/v{current_version}").make_folder()
            start_version = next(
                map(_parse_version, checkpoint.glob("since/v*")), origin
            )
        if start_version == current_version:
            return stream_parquet(
                self.spark, str(self._folder(current_version)), self.schema
            )
        committed_dirs = filter(_is_committed, self._versions())
        later_versions = [
            path.name for path in committed_dirs if _parse_version(path) > start_version
        ]
        versions_glob = (
            self._home
            / f"{{{','.join([self._folder(start_version).name, *later_versions])}}}"
        )
        is_restated = col("_metadata.file_path").rlike(
            f"/({'|'.join(later_versions)})/origin=[0-9]+/[^/]+$"
        )
        return stream_parquet(self.spark, str(versions_glob), self.schema).filter(
            ~is_restated
        )

    def append(self, rows: DataFrame) -> int:
        """Append `rows` and return the row count. Not atomic, so callers must be idempotent."""
        row_count = self._write(rows, self.location)
        self._publish()
        return row_count

    def append_once(self, rows: DataFrame, load: str) -> int | None:
        """Atomically append `rows` and return the row count, or None if `load` already exists.

        The load is committed with a single directory rename. This requires atomic renames, as do
        Spark's own streaming checkpoints.
        """
        if self.spec.partitioning:
            raise ValueError(f"{self.spec.name} is kept by partition, not by load.")
        target_dir = self.location / f"load={load}"
        row_count = None
        if not target_dir.exists():
            staging_dir = self._staging_path()
            row_count = self._write(rows, staging_dir)
            staging_dir.move_to(target_dir)
        self._publish()
        return row_count

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._add_version(lambda folder: self._write(rows, folder))

    def restate(self, rows: DataFrame) -> None:
        """Like `replace`, but for backfilling existing rows. Streams do not reprocess them."""
        origin = self.origin

        def write_restated(folder: Location) -> None:
            self._write(rows, folder / f"origin={origin}")
            (folder / "_SUCCESS").write_text("")

        self._add_version(write_restated)

    def _add_version(self, write_fn: Callable[[Location], object]) -> None:
        version_dir = self._folder(next(map(_parse_version, self._versions()), 0) + 1)
        write_fn(version_dir)
        self._publish()
        self._written.append(version_dir)
        if self.keep_versions and len(self._written) > self.keep_versions:
            self._written.popleft().remove()

    def _folder(self, version: int) -> Location:
        return self._home / f"v{version:08d}"

    def _versions(self) -> Iterator[Location]:
        """List all version directories, including uncommitted ones, newest first."""
        return self._home.glob("v*", reverse=True)

    def _declaration(self) -> Location | None:
        return next(self._home.glob("_declared/*.json", reverse=True), None)

    def _staging_path(self) -> Location:
        return self._home / f"_staging/{uuid.uuid4().hex}"

    def _read(self, paths: Iterable[Location]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(str, paths))

    def _write(self, rows: DataFrame, folder: Location) -> int:
        rows, observation = observe_row_count(conform_to_schema(rows, self.schema))
        write_parquet(rows, folder)
        return observation.get["rows"]

    def _declare(self, schema: StructType) -> None:
        staging_file = self._staging_path()
        staging_file.write_text(
            json.dumps({"comment": self.spec.comment, "schema": schema.jsonValue()})
        )
        staging_file.move_to(self._home / f"_declared/{len(schema):04d}.json")

    def _publish(self) -> None:
        """Sync the table's current location and schema to the catalog, if it has a database."""
        if self.database:
            self._name_in_sql(self.sql_name)

    def _name_in_sql(self, name: str) -> None:
        spark, path = self.spark, str(self.location)
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=path)
            existing_cols = spark.table(name).columns
            new_cols = StructType(
                [field for field in self.schema if field.name not in existing_cols]
            )
            if new_cols.fields:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_cols.toDDL()})")
        else:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {{folder}}",
                folder=str(self._parent),
            )
            spark.catalog.createTable(
                name,
                path,
                "parquet",
                self.schema,
                self.spec.comment,
                recursiveFileLookup="true",
            )


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return `rows` and an observation that reports their count once they have been written."""
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows")), observation


def write_parquet(rows: DataFrame, folder: Location, *partition_by: str) -> None:
    """Append Parquet files to `folder`, committing only this job's output once all tasks finish."""
    options = {
        "mapreduce.fileoutputcommitter.algorithm.version": "1",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        # Without a unique attempt ID, writes share a temporary directory, so a retry would also
        # commit the completed tasks of a killed job and duplicate their rows.
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30)),
    }
    rows.write.options(**options).parquet(
        str(folder), "append", list(partition_by) or None
    )


def _parse_version(folder: Location) -> int:
    return int(folder.name.removeprefix("v"))


def _is_committed(folder: Location) -> bool:
    return (folder / "_SUCCESS").exists()
