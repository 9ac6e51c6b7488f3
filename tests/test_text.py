"""Tests for detecting numbers that would lose precision when parsed. All inputs are synthetic."""

import re
from itertools import product

from pyspark.sql.functions import col

from fleetwake.functions import text
from fleetwake.session import create_local_df
from tests.support import line


def get_extreme_number_flags(spark, texts: list[str]) -> dict[str, bool]:
    df = create_local_df(spark, [(value,) for value in texts], "line string")
    return dict(df.select("line", text.has_extreme_number(col("line"))).collect())


def test_prefilter_skips_full_regex_for_short_plain_numbers(spark, monkeypatch):
    monkeypatch.setattr(text, "_EXTREME", r"\d")
    expected = {line("A", 1.5): False, line("A", 1, odometer=1e300): True}
    assert get_extreme_number_flags(spark, list(expected)) == expected


def test_prefilter_has_no_false_negatives(spark):
    digits = ["7" * length for length in (0, 1, 16, 17, 36, 37, 38, 80)]
    suffixes = ["", ".", ".5", "e", ".E", "e12", "E-123", "e+999,", " e999"]
    prefixes = ["", ".", "1.", '{"e":1,\n"a":-']
    texts = [
        *map("".join, product(prefixes, digits, suffixes)),
        "1," * 100_000,
        "1," * 100_000 + "1e999",
    ]
    assert get_extreme_number_flags(spark, texts) == {
        value: bool(re.search(text._EXTREME, value)) for value in texts
    }
