"""Cluster utilities for the text operators: running Python tasks and staging intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources
from itertools import count
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from fleetwake.sources.files import Location

BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
Stage = Callable[[DataFrame], DataFrame]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_lock = Lock()
# Per session: the number of active writes, and the original cleanup setting to restore afterwards.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = Lock()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `mapInArrow` in batches of a few megabytes."""
    ship_package_to_executors(rows.sparkSession)
    rows.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    return rows.mapInArrow(func, schema)


def ship_package_to_executors(spark: SparkSession) -> None:
    """Send the package source to all current and future executors, once per application."""
    with _package_lock:
        if spark.sparkContext not in _contexts_with_package:
            archive = Location.scratch(spark) / "fleetwake-sources.zip"
            archive.write_bytes(_zip_sources())
            spark.sparkContext.addPyFile(str(archive))
            _contexts_with_package.add(spark.sparkContext)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    pending = [("fleetwake", resources.files("fleetwake"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch directory for the lifetime of the application."""
    return _written(rows, Location.scratch(rows.sparkSession) / "rows")


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `store` whose tables are deleted when the context exits."""
    folder = Location.scratch(spark)
    step_counter = count()
    try:
        yield lambda rows: _written(rows, folder / f"step-{next(step_counter)}")
    finally:
        folder.remove()


def write_table(rows: DataFrame, folder: Location, mode: str = "errorifexists") -> None:
    """Write `rows` as Parquet and clean up the query's shuffle files, which are no longer needed."""
    with freeing_shuffles(rows.sparkSession):
        rows.write.mode(mode).parquet(str(folder))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the setting when the last overlapping context exits."""
    with _active_writes_lock:
        n_writes, original_setting = _active_writes.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _active_writes[spark] = n_writes + 1, original_setting
    try:
        yield
    finally:
        with _active_writes_lock:
            if n_remaining := _active_writes.pop(spark)[0] - 1:
                _active_writes[spark] = n_remaining, original_setting
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)


def _written(rows: DataFrame, folder: Location) -> DataFrame:
    write_table(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def create_output_dir(spark: SparkSession, path: str) -> Location:
    """Create an output directory, raising `FileExistsError` rather than overwriting one."""
    folder = Location.at(spark, path)
    if folder.exists():
        raise FileExistsError(f"{folder} exists already.")
    folder.make_folder()
    return folder


@contextmanager
def task_output(path: str, attempt: int) -> Iterator[pa.NativeFile]:
    """Open a temporary file for a task's output, and rename it to `path` on success.

    A retried or speculative attempt writes the same bytes, so it can safely overwrite the file.
    """
    filesystem, fs_path = _file_system(path)
    folder, _, filename = fs_path.rpartition("/")
    temp_path = f"{folder}/.{filename}.attempt-{attempt}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        yield output
    filesystem.move(temp_path, fs_path)


def open_task_input(path: str) -> pa.NativeFile:
    """Open a file for random-access reads within a task."""
    filesystem, fs_path = _file_system(path)
    return filesystem.open_input_file(fs_path)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified path, which is not URL-encoded, to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
