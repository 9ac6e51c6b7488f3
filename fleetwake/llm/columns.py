"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def doc_key() -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64(text_or_empty())).cast(DOC_KEY_TYPE)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for narrow rows that are joined to texts or similarly wide rows.

    The narrow side grows with the corpus, so it is never broadcast, and a hash join avoids sorting
    the texts.
    """
    return df.hint("shuffle_hash")


def filter_by_doc_keys(
    docs: DataFrame, keys_df: DataFrame, how: str, key: Column | None = None
) -> DataFrame:
    """Filter `docs` with a `semi` or `anti` join against the `doc_key` column of `keys_df`."""
    key_alias = unique_column_name(docs, "doc_key")
    lookup_df = hint_shuffle_hash(keys_df.select(col("doc_key").alias(key_alias)))
    return docs.join(
        lookup_df, (doc_key() if key is None else key) == col(key_alias), how
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def array_cumsum(numbers: Column) -> Column:
    """Compute the cumulative sum of an array in O(log n) passes."""

    def add_shifted(sums: Column, offset: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), log2(size(values) + 1).cast("int"))
        offsets = transform(passes, lambda exponent: F.pow(2, exponent).cast("int"))
        return aggregate(offsets, values, add_shifted)

    return bind(numbers, scan)
