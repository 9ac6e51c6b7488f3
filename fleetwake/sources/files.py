"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

from fleetwake.session import get_shared_dir

GLOB_CHARACTERS = frozenset("{}[]*?\\")


@dataclass(frozen=True)
class Location:
    """A file or directory, such as `hdfs://fleet/prod` or `/data/fleet`. Create one with `at`."""

    path: str
    _file_system: JavaObject = field(repr=False, compare=False)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Location":
        if not GLOB_CHARACTERS.isdisjoint(path):
            raise ValueError(
                f"Spark would take {path} for a pattern, not for one folder."
            )
        hadoop_path = _get_hadoop_path_class()(path)
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(file_system.makeQualified(hadoop_path).toString(), file_system)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Location":
        """Create a subdirectory of the shared directory that is deleted on application exit."""
        scratch_dir = (
            cls.at(spark, get_shared_dir(spark)) / f"fleetwake-{uuid.uuid4().hex}"
        )
        scratch_dir.make_folder()
        scratch_dir._file_system.deleteOnExit(scratch_dir._hadoop_path)
        return scratch_dir

    def __truediv__(self, name: str) -> "Location":
        return replace(self, path=f"{self.path.removesuffix('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def glob(self, pattern: str, reverse: bool = False) -> Iterator["Location"]:
        """Return the paths under this directory that currently match `pattern`, sorted by path.

        Matches are fetched from the JVM lazily, so getting the first is cheap.
        """
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        ordered_matches = reversed(matches) if reverse else matches
        return (
            replace(self, path=match.getPath().toString()) for match in ordered_matches
        )

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not already exist."""
        source = self._hadoop_path
        destination = target._hadoop_path
        if self._file_system.exists(destination):
            raise FileExistsError(f"Cannot move {self} to {target}, which exists.")
        if not self._file_system.rename(source, destination):
            raise OSError(f"Cannot move {self} to {target}.")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, data: bytes) -> None:
        """Write `data` to a new file, failing if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    @property
    def _hadoop_path(self) -> JavaObject:
        return _get_hadoop_path_class()(self.path)


@cache
def _get_hadoop_path_class() -> JavaClass:
    return SparkContext._jvm.org.apache.hadoop.fs.Path
