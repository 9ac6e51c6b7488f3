"""Exact substring deduplication by distributed prefix doubling.

Suffixes are first ranked by their leading bytes. Each iteration then pairs a position's rank with
the rank at a later offset, sorts the pairs and reranks them, doubling the comparison depth (Manber
and Myers, 1993). Suffixes are dropped once they are unique, so those remaining at the length
threshold start a duplicate substring (Lee et al., "Deduplicating Training Data Makes Language
Models Better", 2022).

One row per byte would be dozens of times the corpus size. Two lossless optimizations avoid this:

- A suffix whose minimizer occurs once in the corpus is unique, and is never ranked.
- Positions and ranks are run-length encoded; see `suffix_ranks`.

Identical runs are deduplicated before each sort, so even a passage that makes up a third of the
corpus is sorted only once.

The same algorithm finds duplicate word sequences by using word hashes instead of bytes as symbols.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from fleetwake.llm import arrays
from fleetwake.llm.columns import (
    DOC_KEY_TYPE,
    hint_shuffle_hash,
    bind,
    doc_key,
    select_id_and_text,
)
from fleetwake.llm.suffix_ranks import (
    RANK_BLOCK,
    Runs,
    split_runs_by_block,
    merge_adjacent_runs,
    minimizer_runs,
    pair_ranks,
    rank_pairs,
    rank_windows,
    union_of_ranges,
)
from fleetwake.llm.workspace import Batches, Stage, map_batches, staging, store

# Maximum depth at which suffixes are compared symbol by symbol, before prefix doubling starts.
MAX_SEED_DEPTH = 64
# A minimizer bucket with more distinct text pieces than this is skewed, and is shuffled by window.
MAX_BUCKET_PIECES = 4096
# A position packs the partition id, region index within the partition and offset within the region.
REGION_BITS, SYMBOL_BITS = 23, 17
REGION_WINDOWS = 1 << (SYMBOL_BITS - 1)
MAX_THRESHOLD = REGION_WINDOWS // 2
# Hashing makes many passes over each chunk, so it is fastest when the chunk fits in the CPU cache.
HASHED_BYTES = 32 << 10


class Alphabet(NamedTuple):
    """A function to `split` texts into symbols and offsets, and the symbol `size` in bytes."""

    split: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    size: int

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a binary array of concatenated symbols into flat symbols and row offsets."""
        data, offsets = arrays.flat_bytes(packed)
        return data.view(f"u{self.size}"), offsets // self.size


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flat_bytes(texts)
    return arrays.hash_fields(data, offsets, arrays.is_blank(data))


BYTES = Alphabet(arrays.flat_bytes, 1)
WORDS = Alphabet(_hash_words, 8)


def remove_duplicate_substrings(
    docs_df: DataFrame, min_bytes: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once.

    Returns `doc_id`, `n_bytes`, the removed `spans` (`start`, exclusive `end`) and the `kept`
    bytes, which may be cut mid-character. All occurrences are removed, including overlapping ones
    and repeats within a document, so no copy of a duplicate row's text is retained. Matches never
    cross document boundaries. Null, empty and short texts have no spans.

    A passage of many short words may be shorter than `min_bytes`. If `passage_words` is set, a
    `passages` column lists the spans covered by duplicate sequences of that many words, using the
    same rules but with word offsets. These spans are reported, not removed. Words are split on
    ASCII whitespace of any type or length, and are compared by 64-bit hash.
    """
    if not 1 <= min_bytes <= MAX_THRESHOLD:
        raise ValueError(f"min_bytes must be between 1 and {MAX_THRESHOLD}.")
    if passage_words is not None and not 1 <= passage_words <= MAX_THRESHOLD:
        raise ValueError(f"passage_words must be between 1 and {MAX_THRESHOLD}.")
    texts_df = select_id_and_text(docs_df).select(
        doc_key().alias("doc_key"), col("text").cast("binary")
    )
    result_df = _with_spans(
        texts_df, "spans", _find_duplicate_spans(texts_df, BYTES, min_bytes)
    )
    columns = [
        "doc_key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("text"), col("spans")).alias("kept"),
    ]
    if passage_words is not None:
        result_df = _with_spans(
            result_df, "passages", _find_duplicate_spans(texts_df, WORDS, passage_words)
        )
        columns.append("passages")
    return result_df.select(*columns)


def _with_spans(texts: DataFrame, name: str, spans_df: DataFrame) -> DataFrame:
    joined_df = texts.join(
        hint_shuffle_hash(spans_df.withColumnRenamed("spans", name)), "doc_key", "left"
    )
    return joined_df.withColumn(name, coalesce(name, array()))


def _find_duplicate_spans(
    texts: DataFrame, alphabet: Alphabet, window: int
) -> DataFrame:
    """Return `spans` for each document containing a duplicate substring of `window` symbols."""
    with staging(texts.sparkSession) as stage:
        regions_df = stage(_find_candidate_regions(texts, alphabet, window, stage))
        depths = _doubling_depths(window)
        ranks_df = _compute_initial_ranks(regions_df, alphabet, depths[0], stage)
        for depth, next_depth in pairwise(depths):
            pairs_df = stage(_build_rank_pairs(ranks_df, next_depth - depth))
            ranks_df = _rerank_pairs(pairs_df)
            if pairs_df.isEmpty():
                break
        return store(_merge_covered_spans(ranks_df, regions_df, window))


def _doubling_depths(window: int) -> list[int]:
    """Return depths that at most double at each step and end at `window`, e.g. 50, 100, 200, 400."""
    depths = [window]
    while depths[0] > MAX_SEED_DEPTH:
        depths.insert(0, (depths[0] + 1) // 2)
    return depths


def _find_candidate_regions(
    texts: DataFrame, alphabet: Alphabet, window: int, stage: Stage
) -> DataFrame:
    """Return the text regions that may contain duplicate windows, with their start `position`."""
    texts = texts.withColumn("owner", xxhash64("doc_key"))
    anchors_df = stage(
        map_batches(
            texts.select("owner", "text"),
            partial(_find_anchors, alphabet, window),
            "anchor long, uses long, owner long, windows long",
        )
    )
    duplicate_anchors_df = (
        anchors_df.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    candidates_df = (
        anchors_df.join(duplicate_anchors_df.select("anchor"), "anchor", "left_semi")
        .groupBy("owner")
        .agg(sort_array(collect_set("windows")).alias("windows"))
    )
    return map_batches(
        texts.join(hint_shuffle_hash(candidates_df), "owner").select(
            "doc_key", "text", "windows"
        ),
        partial(_extract_regions, alphabet, window),
        f"doc_key {DOC_KEY_TYPE}, start long, position long, text binary",
    )


def _find_anchors(alphabet: Alphabet, window: int, batches: Batches) -> Batches:
    """Yield each minimizer with its `windows`, packed as a 32-bit start and a 32-bit count."""
    for batch in batches:
        runs, counts = merge_adjacent_runs(
            _compute_minimizers(*alphabet.split(batch["text"]), window), slope=0
        )
        doc_hashes = batch["owner"].take(runs.row)
        packed_windows = runs.start << 32 | runs.length
        yield pa.record_batch(
            dict(
                anchor=runs.value, uses=counts, owner=doc_hashes, windows=packed_windows
            )
        )


def _compute_minimizers(data: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    chunk_runs = []
    for chunk in arrays.chunk_by_weight(np.diff(offsets), HASHED_BYTES):
        bounds = offsets[chunk.start : chunk.stop + 1]
        runs = minimizer_runs(data[bounds[0] : bounds[-1]], bounds - bounds[0], window)
        chunk_runs.append(runs._replace(row=runs.row + chunk.start))
    return Runs(*map(np.concatenate, zip(*chunk_runs, strict=True)))


def _extract_regions(alphabet: Alphabet, window: int, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    n_regions = 0
    for batch in batches:
        packed_windows, offsets = arrays.flatten_lists(batch["windows"])
        row = arrays.parent_indices(np.diff(offsets))
        candidate_ranges = union_of_ranges(
            row << 32 | packed_windows >> 32, packed_windows & 0xFFFFFFFF
        )
        _, start, length = split_runs_by_block(*candidate_ranges, REGION_WINDOWS)
        row, start = start >> 32, start & 0xFFFFFFFF
        region_index = n_regions + np.arange(len(row))
        n_regions += len(row)
        if n_regions >> REGION_BITS:
            raise OverflowError(
                "Too much text for one task; raise spark.sql.shuffle.partitions."
            )
        data, text_offsets = alphabet.split(batch["text"])
        region_starts = text_offsets[row] + start
        bounds = zip(region_starts, region_starts + length + window - 1, strict=True)
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"].take(row),
                "start": start,
                "position": (partition_id << REGION_BITS | region_index) << SYMBOL_BITS,
                "text": pa.array(
                    [data[begin:end].tobytes() for begin, end in bounds], pa.binary()
                ),
            }
        )


def _compute_initial_ranks(
    regions_df: DataFrame, alphabet: Alphabet, depth: int, stage: Stage
) -> DataFrame:
    """Compute ranks at the initial depth. Bucketing by minimizer co-locates identical windows."""
    pieces_df = map_batches(
        regions_df.select("position", "text"),
        partial(_extract_pieces, alphabet, depth),
        "bucket long, piece binary, position long",
    )
    piece_hash = xxhash64("piece").alias("kind")
    distinct_df = stage(_deduplicate_runs(pieces_df, "bucket", "piece")).withColumn(
        "kind", piece_hash
    )
    skewed_buckets_df = stage(
        distinct_df.groupBy("bucket").count().filter(col("count") > MAX_BUCKET_PIECES)
    )
    ranked_df = map_batches(
        distinct_df.join(skewed_buckets_df, "bucket", "anti")
        .repartition("bucket")
        .sortWithinPartitions("bucket"),
        partial(_rank_pieces, alphabet, depth),
        "bucket long, kind long, offset long, new_rank long, new_length long",
    )
    skewed_pieces_df = distinct_df.join(skewed_buckets_df, "bucket", "left_semi")
    ranked_df = ranked_df.unionByName(
        _rank_skewed_buckets(skewed_pieces_df, alphabet, depth)
    )
    return _propagate_ranks(
        ranked_df, pieces_df.select("bucket", piece_hash, "position"), "bucket", "kind"
    )


def _extract_pieces(alphabet: Alphabet, depth: int, batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "text", 8 * HASHED_BYTES):
        data, offsets = alphabet.unpack(batch["text"])
        runs = _compute_minimizers(data, offsets, depth)
        n_symbols = runs.length + depth - 1
        pieces = data[
            arrays.concat_ranges(offsets[runs.row] + runs.start, n_symbols)
        ].view(np.uint8)
        yield pa.record_batch(
            {
                "bucket": runs.value,
                "piece": arrays.to_binary_array(
                    pieces, arrays.lengths_to_offsets(n_symbols * alphabet.size)
                ),
                "position": batch["position"].to_numpy()[runs.row] + runs.start,
            }
        )


def _rank_pieces(alphabet: Alphabet, depth: int, batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        piece_stats = arrays.columns_to_numpy(batch, "bucket", "least", "uses")
        ranks = rank_windows(*alphabet.unpack(batch["piece"]), depth, *piece_stats)
        yield _with_new_ranks(batch.select(["bucket", "kind"]), ranks)


def _rank_skewed_buckets(
    pieces_df: DataFrame, alphabet: Alphabet, depth: int
) -> DataFrame:
    """Rank like `_rank_pieces`, but with one row per window to spread each bucket across tasks."""
    symbol_size = alphabet.size
    offsets = explode(
        sequence(lit(0), (F.length("piece") / symbol_size).cast("int") - depth)
    )
    windows_df = pieces_df.withColumn("offset", offsets).withColumn(
        "window",
        substring("piece", col("offset") * symbol_size + 1, lit(depth * symbol_size)),
    )
    ranks_df = windows_df.groupBy("window").agg(
        F.min(col("least") + col("offset")).alias("new_rank"),
        F.sum("uses").alias("all_uses"),
    )
    return windows_df.join(ranks_df.filter("all_uses > 1"), "window").select(
        "bucket", "kind", "offset", "new_rank", lit(1).alias("new_length")
    )


def _build_rank_pairs(ranks_df: DataFrame, offset: int) -> DataFrame:
    """Build runs of rank pairs, each encoded as the first `rank` and the `gap` to the second."""

    def pair_batches(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "region"):
            runs = Runs(
                *arrays.columns_to_numpy(batch, "region", "position", "length", "rank")
            )
            pairs = pair_ranks(runs, offset)
            yield pa.record_batch(list(pairs), ["position", "length", "rank", "gap"])

    sorted_ranks_df = ranks_df.repartition(_region_id()).sortWithinPartitions(
        "position"
    )
    return map_batches(
        sorted_ranks_df.withColumn("region", _region_id()),
        pair_batches,
        "position long, length long, rank long, gap long",
    )


def _rerank_pairs(pairs_df: DataFrame) -> DataFrame:
    """Sort the rank pairs and assign the same new rank to all positions that share a pair."""

    def rerank_batches(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "gap", "block"):
            ranks = rank_pairs(
                *arrays.columns_to_numpy(
                    batch, "gap", "rank", "length", "least", "uses"
                )
            )
            yield _with_new_ranks(batch.select(["rank", "gap", "length"]), ranks)

    sorted_pairs_df = (
        _deduplicate_runs(pairs_df, "rank", "gap", "length")
        .withColumn("block", col("rank") - col("rank") % RANK_BLOCK)
        .repartition("block", "gap")
        .sortWithinPartitions("block", "gap", "rank")
    )
    ranked_df = map_batches(
        sorted_pairs_df,
        rerank_batches,
        "rank long, gap long, length long, offset long, new_rank long, new_length long",
    )
    return _propagate_ranks(ranked_df, pairs_df, "rank", "gap", "length")


def _deduplicate_runs(runs: DataFrame, *key_cols: str) -> DataFrame:
    return runs.groupBy(*key_cols).agg(
        F.min("position").alias("least"), count("*").alias("uses")
    )


def _with_new_ranks(keys: pa.RecordBatch, ranks: Runs) -> pa.RecordBatch:
    return pa.record_batch(
        [*keys.take(ranks.row).columns, ranks.start, ranks.value, ranks.length],
        [*keys.schema.names, "offset", "new_rank", "new_length"],
    )


def _propagate_ranks(
    ranked_df: DataFrame, runs: DataFrame, *join_keys: str
) -> DataFrame:
    """Join the ranks of deduplicated runs back to all of their occurrences."""
    return runs.join(ranked_df, list(join_keys)).select(
        (col("position") + col("offset")).alias("position"),
        col("new_rank").alias("rank"),
        col("new_length").alias("length"),
    )


def _region_id() -> Column:
    return shiftright("position", SYMBOL_BITS)


def _merge_covered_spans(
    ranks_df: DataFrame, regions_df: DataFrame, window: int
) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate windows into maximal spans."""

    def merge_spans(spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
        last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
        return zip_with(
            first_spans, last_spans, lambda a, b: _span(a["start"], b["end"])
        )

    start = col("start") + col("position") % (1 << SYMBOL_BITS)
    covered_spans = collect_set(_span(start, start + col("length") + window - 1))
    return (
        ranks_df.withColumn("region", _region_id())
        .join(
            regions_df.select(_region_id().alias("region"), "doc_key", "start"),
            "region",
        )
        .groupBy("doc_key")
        .agg(bind(sort_array(covered_spans), merge_spans).alias("spans"))
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` outside `spans`, which must be sorted."""

    def concat_gaps(data: Column) -> Column:
        gap_starts = concat(array(lit(0).cast("long")), spans["end"])
        gap_ends = concat(spans["start"], array(F.length(data).cast("long")))
        gaps = zip_with(
            gap_starts, gap_ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return array_join(gaps, "").cast("binary")

    return bind(text, concat_gaps)
