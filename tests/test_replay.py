"""Tests for the source file names assigned to replayed files, using synthetic paths."""

from pyspark.sql.functions import col

from fleetwake.session import create_local_df, materialize
from fleetwake.sources.replay import restore_archived_file_name
from tests.support import get_physical_plan


def test_original_file_names_are_restored_without_per_row_regex_compilation(spark):
    original_names = {
        "a.json": "a.json",
        "$1+\\": "$1+\\",
        "a%3Ab+%2541": "a:b+%41",
        "": "",
    }
    expected = {path: path for path in ("/in/a.json", "/100%/name=%41.file/part-0")}
    for root in ("/in/replayed", "/100%/replayed"):
        for escaped, name in original_names.items():
            expected[f"{root}/{'0' * 32}/name={escaped}.file/part-0"] = f"{root}/{name}"
    paths_df = materialize(
        create_local_df(spark, [(path,) for path in expected], "path string")
    )
    restored_df = paths_df.select(
        "path", restore_archived_file_name(col("path")).alias("name")
    )
    assert dict(restored_df.collect()) == expected
    assert "split(" not in get_physical_plan(restored_df)
