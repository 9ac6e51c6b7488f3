"""Streaming file sources that read each file under a directory exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

FILE_SOURCE_OPTIONS = {
    # By default, Spark silently skips files over a week older than the newest one it has seen.
    "maxFileAge": "36500d",
    # Besides scanning subdirectories, this lists each path once. Without it, a file name with a
    # glob character, such as a[1].json, makes Spark read all other files in the batch twice.
    "recursiveFileLookup": "true",
}


@dataclass(frozen=True)
class BatchCap:
    """A batch size limit, in source files or approximate bytes. Files are never split."""

    max_files: int | None = None
    max_bytes: int | None = None

    def __post_init__(self) -> None:
        if None not in (self.max_files, self.max_bytes):
            raise ValueError("Cap a batch by files or by bytes, not by both.")
        if (self.max_files or self.max_bytes or 0) < 1:
            raise ValueError("A cap needs a positive number of files or bytes.")


def create_file_stream_reader(
    spark: SparkSession, cap: BatchCap | None = None
) -> DataStreamReader:
    """Create a streaming file reader, optionally rate-limited by `cap`."""
    reader = spark.readStream.options(**FILE_SOURCE_OPTIONS)
    if cap and cap.max_files:
        return reader.option("maxFilesPerTrigger", cap.max_files)
    return reader.option("maxBytesPerTrigger", cap.max_bytes) if cap else reader


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files under `path`, reading each once as it arrives."""
    return create_file_stream_reader(spark).schema(schema).parquet(path)
