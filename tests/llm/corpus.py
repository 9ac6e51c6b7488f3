"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetwake.session import create_local_df

# Column names the operators use internally and must also tolerate in their input.
CLASHING_COLUMNS = (
    "doc_key doc_key_ blob findings spans kept words lines level stratum score features ids start "
    "node key position count content payload original quality"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds share words but rarely trigrams."""
    rng = random.Random(str(seed))
    syllables = "ba de ki lo mu né pra sto tü ven wix zo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    delimited_words = (
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    )
    return "".join(delimited_words).strip()


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace up to `n_edits` randomly chosen words in `text`."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_docs() -> list[tuple]:
    """Return rows with null, empty and very long texts, null and duplicate IDs, and exact copies."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b"),
        (-4, "one"),
        (-5, "\x00 NUL, 😀 astral, 漢字 and a\u00a0no-break  space \n\n end "),
        (-6, generate_text("long", 60_000)),
        (-7, generate_text("repeated row", 90)),
        (-7, generate_text("repeated row", 90)),
        (-8, generate_text("one text of an id", 90)),
        (-8, generate_text("another text of that id", 90)),
        (None, generate_text("no id", 90)),
        (None, None),
    ]


def create_docs_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, any extra columns and `CLASHING_COLUMNS`."""
    docs = create_local_df(spark, rows, f"doc_id long, text string{extra_schema}")
    return docs.coalesce(3).withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def create_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, quality int").withColumn(
        "text", lit("extra")
    )
