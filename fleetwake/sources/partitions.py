"""Partitioned tables that support partition pruning and partition-level overwrites.

    silver_pings/v00000000/generation=0/day=2025-03-03/part-....parquet     appended
    silver_pings/v00000000/generation=1/day=2025-03-03/part-....parquet     rewritten
    silver_pings/v00000000/generation=2/day=2025-03-03/part-....parquet     appended after rewrite

Appends go to even generations and rewrites to odd ones. A rewritten partition supersedes the same
partition in all earlier generations. Existing files are never moved, so readers keep a consistent
snapshot and streams can distinguish new rows from rewritten ones.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
)

from fleetwake.operators.validation import conform_to_schema
from fleetwake.schemas import INT, TIMESTAMP
from fleetwake.sources.files import Location
from fleetwake.sources.tables import Table, observe_row_count, write_parquet

# Spark's default partition for null values. Also used here for files that span multiple partitions.
MIXED = "__HIVE_DEFAULT_PARTITION__"
# Lookups use exact min/max bounds for the top N partitions by lookup rows, coarser ones elsewhere.
EXACT_RANGES = 8


class PartitionedTable(Table):
    """A table with a `partitioning`. A `folder` is a partition value as a string, or `MIXED`."""

    def has_files(self) -> bool:
        return any(self.location.glob(f"generation=*/{self._key}=*"))

    def superseded(self) -> list[Location]:
        """Return the directories of older versions and of partitions superseded by a rewrite."""
        latest_rewrites = self._rewritten_in()
        return super().superseded() + [
            partition_dir
            for partition_dir in self._partitions(latest_rewrites)
            if _parse_generation(partition_dir)
            < latest_rewrites[partition_dir.name.partition("=")[2]]
        ]

    def read(self) -> DataFrame:
        return self._scan([self.location]).drop(self._key)

    def read_by_partition(self) -> DataFrame:
        """Read the table with its partition column (e.g. `day`) to allow partition pruning."""
        df = self._scan([self.location])
        mixed_df = df.filter(isnull(self._key)).withColumn(
            self._key, self.partition_value
        )
        return df.filter(isnotnull(self._key)).union(mixed_df)

    def read_with_folders(self) -> DataFrame:
        """Read the table with each row's physical partition in `folder`, as `rewrite` expects."""
        df = self._scan([self.location])
        return df.withColumn("folder", expr(self._folder_sql)).drop(self._key)

    def read_matching(
        self, rows: DataFrame, whole_partitions: bool = False
    ) -> DataFrame:
        """Return a superset of the stored rows that match `rows` on the partitioning column.

        Only the partitions that `rows` fall in are listed, regardless of how many there are. Unless
        `whole_partitions` is set, range predicates covering `rows` are also pushed down to Parquet.
        """
        if not self.has_files():
            return self.read().limit(0)
        field = self.spec.schema[self.spec.partitioning.column]
        column = col(field.name)
        is_timestamp = field.dataType == TIMESTAMP
        # Collect epoch microseconds: a faulty clock can report years outside datetime's range.
        raw_value = unix_micros(column) if is_timestamp else column

        def to_literal(value: int | str) -> Column:
            return timestamp_micros(lit(value)) if is_timestamp else lit(value)

        partition_stats = rows.groupBy(
            self.partition_value.cast("string").alias("folder")
        ).agg(
            F.min(raw_value).alias("low"),
            F.max(raw_value).alias("high"),
            count("*").alias("rows"),
        )
        partition_stats = partition_stats.toArrow().to_pylist()
        folders = [MIXED, *(stats["folder"] or MIXED for stats in partition_stats)]
        stored_df = self._scan(self._partitions(folders)).filter(
            _in_predicate_sql(self._folder_sql, folders)
        )
        if whole_partitions:
            return stored_df.drop(self._key)
        predicates = (
            column.between(*map(to_literal, bounds))
            for bounds in _compute_covering_ranges(partition_stats)
        )
        return stored_df.filter(
            reduce(or_, predicates, isnull(column) & field.nullable)
        ).drop(self._key)

    def stream(self, checkpoint: Location | None = None) -> DataFrame:
        """Stream the snapshot from when `checkpoint` was first used, plus all later appends."""
        start_generation = self._appending_to(self.location)
        if checkpoint and (
            start_marker := next(checkpoint.glob("since/generation=*"), None)
        ):
            start_generation = _parse_generation(start_marker)
        elif checkpoint:
            (checkpoint / f"since/generation={start_generation}").make_folder()
        generation_sql = _partition_value_sql("generation")
        is_snapshot_or_append = (
            f"{generation_sql} < {start_generation} OR {generation_sql} % 2 = 0"
        )
        was_live_at_start = self._live(
            generation_sql, _partition_value_sql(self._key), start_generation
        )
        return super().stream().filter(is_snapshot_or_append).filter(was_live_at_start)

    def restate(self, rows: DataFrame) -> None:
        """Delegate to `replace`. Use `rewrite` instead if existing streams must continue."""
        self.replace(rows)

    def rewrite(self, rows: DataFrame, folders: list[str]) -> None:
        """Overwrite the partitions in `folders` with the `rows` that have a matching `folder`."""
        rows = rows.filter(_in_predicate_sql("folder", folders))
        partition_value = nullif("folder", lit(MIXED)).cast(
            self.spec.partitioning.data_type
        )
        partitioned_df = rows.select(
            *self.schema.names, partition_value.alias(self._key)
        )
        partitioned_df = partitioned_df.hint("rebalance", self._key)
        self._supersede(
            folders, lambda staging_dir: self._write_sorted(partitioned_df, staging_dir)
        )

    def reorder(
        self, keys: list[str], num_files: int, across_partitions: bool = False
    ) -> None:
        """Cluster the table into sorted files with disjoint ranges of `keys`. Rows are unchanged.

        Clustering is per partition by default. With `across_partitions` it is global, and the files
        are written to the `MIXED` partition.
        """

        def write_clustered(staging_dir: Location) -> None:
            df, sort_cols = self.read(), keys
            if not across_partitions:
                df = df.withColumn(self._key, self.partition_value)
                sort_cols = [self._key, *keys]
            df = df.repartitionByRange(num_files, *sort_cols).sortWithinPartitions(
                *sort_cols
            )
            if across_partitions:
                write_parquet(df, staging_dir / f"{self._key}={MIXED}")
            else:
                write_parquet(df, staging_dir, self._key)

        if (
            existing_folders := self.read_with_folders()
            .select("folder")
            .distinct()
            .collect()
        ):
            self._supersede([folder for (folder,) in existing_folders], write_clustered)

    def adopt_loose_files(self) -> None:
        """Migrate the table to this layout if it has files outside the generation directories."""
        if any(self.location.glob("[^_.g]*")):
            self.replace(super().read())

    @property
    def partition_value(self) -> Column:
        return expr(self.spec.partitioning.value)

    @property
    def _key(self) -> str:
        return self.spec.partitioning.name

    @property
    def _folder_sql(self) -> str:
        return f"coalesce(string({self._key}), '{MIXED}')"

    def _partitions(self, folders: Iterable[str]) -> Iterable[Location]:
        return self.location.glob(f"generation=*/{self._key}={{{','.join(folders)}}}")

    def _rewritten_in(self, before: float = float("inf")) -> dict[str, int]:
        """Map each rewritten partition to its latest rewrite generation below `before`."""
        rewrite_dirs = self.location.glob(f"generation=*[13579]/{self._key}=*")
        rewrites = sorted(
            (_parse_generation(path), path.name.partition("=")[2])
            for path in rewrite_dirs
        )
        return {
            folder: generation for generation, folder in rewrites if generation < before
        }

    def _live(self, generation: str, folder: str, before: float = float("inf")) -> str:
        """Build a predicate excluding superseded rows. `generation` and `folder` are SQL."""
        folders_by_generation = {}
        for name, rewrite_generation in self._rewritten_in(before).items():
            folders_by_generation.setdefault(rewrite_generation, []).append(name)
        exclusions = [
            f"{generation} < {n} AND {_in_predicate_sql(folder, folders_by_generation[n])}"
            for n in folders_by_generation
        ]
        return f"NOT ({' OR '.join(exclusions) or 'false'})"

    def _scan(self, paths: Iterable[Location]) -> DataFrame:
        schema = self.schema.add("generation", INT).add(
            self._key, self.spec.partitioning.data_type
        )
        reader = self.spark.read.schema(schema).option("basePath", str(self.location))
        df = reader.parquet(*map(str, paths))
        return df.filter(self._live("generation", self._folder_sql)).drop("generation")

    @staticmethod
    def _appending_to(version_dir: Location) -> int:
        latest_generation = max(
            map(_parse_generation, version_dir.glob("generation=*")), default=0
        )
        return latest_generation + latest_generation % 2

    def _write(self, rows: DataFrame, folder: Location) -> int:
        partitioned_df = conform_to_schema(rows, self.schema).withColumn(
            self._key, self.partition_value
        )
        # Rebalancing splits skewed partitions across tasks and writes small ones as a single file.
        partitioned_df, observation = observe_row_count(
            partitioned_df.hint("rebalance", self._key)
        )
        self._write_sorted(
            partitioned_df, folder / f"generation={self._appending_to(folder)}"
        )
        if not (success_marker := folder / "_SUCCESS").exists():
            success_marker.write_text("")
        return observation.get["rows"]

    def _write_sorted(self, partitioned_df: DataFrame, folder: Location) -> None:
        sorted_df = partitioned_df.sortWithinPartitions(
            self._key, self.spec.partitioning.column
        )
        write_parquet(sorted_df, folder, self._key)

    def _supersede(
        self, folders: list[str], write_fn: Callable[[Location], None]
    ) -> None:
        """Commit a rewrite with a single rename. Partitions without rows get an empty directory."""
        staging_dir = self._staging_path()
        write_fn(staging_dir)
        for folder in folders:
            (staging_dir / f"{self._key}={folder}").make_folder()
        staging_dir.move_to(
            self.location / f"generation={self._appending_to(self.location) + 1}"
        )
        self._publish()

    def _name_in_sql(self, name: str) -> None:
        """Register `name` as a view over all the table's files that filters out superseded rows."""
        files_table = f"`{self.database}`.`{self.spec.name}_files`"
        super()._name_in_sql(files_table)
        is_live = self._live(
            _partition_value_sql("generation"), _partition_value_sql(self._key)
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {{comment}}"
            f" AS SELECT * FROM {files_table} WHERE {is_live}",
            comment=self.spec.comment,
        )


def _parse_generation(folder: Location) -> int:
    return int(str(folder).rpartition("/generation=")[2].partition("/")[0])


def _partition_value_sql(name: str) -> str:
    """Build SQL that parses a partition value from the file path. Filters on it prune files."""
    value_sql = (
        f"substring_index(substring_index(_metadata.file_path, '/{name}=', -1), '/', 1)"
    )
    return f"int({value_sql})" if name == "generation" else value_sql


def _in_predicate_sql(value_sql: str, folders: Iterable[str]) -> str:
    return f"{value_sql} IN ({', '.join(map(repr, folders))})"


def _compute_covering_ranges(partition_stats: list[dict]) -> list[list]:
    """Merge min/max bounds into a few ranges, keeping gaps only next to the largest partitions."""
    partition_stats = [stats for stats in partition_stats if stats["low"] is not None]
    by_row_count = sorted(partition_stats, key=itemgetter("rows"), reverse=True)
    largest_partitions = {stats["folder"] for stats in by_row_count[:EXACT_RANGES]}
    ranges, prev_is_large = [], False
    for stats in sorted(partition_stats, key=itemgetter("low")):
        is_large = stats["folder"] in largest_partitions
        if not ranges or (stats["low"] > ranges[-1][1] and (is_large or prev_is_large)):
            ranges.append([stats["low"], stats["high"]])
        ranges[-1][1], prev_is_large = max(ranges[-1][1], stats["high"]), is_large
    return ranges
