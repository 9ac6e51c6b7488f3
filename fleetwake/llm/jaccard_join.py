"""Exact Jaccard self-join on word shingles, using pigeonhole filtering on parity sketches.

1. Sketch each set once per size band (`parity_sketches`). Similar sets differ in at most `limit`
   segments, so a set with more unique segments than that cannot match and is pruned.
2. Prefix filter: join the rest on their `limit + 1` rarest segments. Any match must share one.
3. Verify each set against one central set, its hub. Sets that pass are connected without being
   compared with each other, so a large cluster of near-duplicates takes linear time.
4. Compare all other sets that share a segment in tiles of bounded size. Hamming distance prunes
   most pairs, the rest are verified, and only a spanning forest of the links is written.

Identical sets are deduplicated up front. No step drops a link that would affect connectivity.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from fleetwake.llm import arrays
from fleetwake.llm.columns import (
    DOC_KEY_TYPE,
    hint_shuffle_hash,
    doc_key,
    unique_column_name,
    text_or_empty,
)
from fleetwake.llm.parity_sketches import (
    build_banded_sketches,
    compute_link_counts,
    build_shingle_sets,
    find_spanning_links,
)
from fleetwake.llm.workspace import Batches, Stage, map_batches, staging, store
from fleetwake.operators.components import connected_components

# A tile holds two blocks of about this many shingles. Each set adds a fixed overhead to the count.
BLOCK_SHINGLES, SET_OVERHEAD = 1 << 20, 400
SKETCHED_BYTES = 1 << 20

SKETCH_SCHEMA = (
    f"doc_key {DOC_KEY_TYPE}, set_id binary, n_shingles long, n_bands int,"
    " sketches array<struct<limit: int, keys: array<long>>>"
)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and `component_size`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than `shingle_words`
    forms one shingle. Documents are linked if the Jaccard similarity of their shingle sets, compared
    as 64-bit hashes, is at least `threshold`. A connected component's id is its minimum `doc_id`,
    and is null only if all its ids are null. Texts that are null or have no words are never linked;
    other duplicate rows are linked to each other.

    `count_links` adds `n_links`, the exact number of other rows linked to a document. This does not
    materialize pairs, but does compare all distinct texts in a near-duplicate cluster, tile by tile.
    """
    return _compute_components(docs, shingle_words, threshold, count_links).select(
        "doc_key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the lowest id in each of the `jaccard_components`.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "doc_key")
    canonical_docs = _compute_components(docs, shingle_words, threshold).filter(
        col("doc_key") == col("first")
    )
    return (
        docs.withColumn(key_col, doc_key())
        .join(
            hint_shuffle_hash(
                canonical_docs.select(col("first").alias(key_col)).distinct()
            ),
            key_col,
            "semi",
        )
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _compute_components(
    docs: DataFrame,
    shingle_words: int,
    min_similarity: float,
    count_links: bool = False,
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must lie in (0, 1]."
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    texts = docs.select(doc_key().alias("doc_key"), text_or_empty().alias("text"))
    sketch = partial(_sketch_batches, shingle_words, threshold)
    with staging(docs.sparkSession) as stage:
        sketches = stage(map_batches(texts, partial(sketch, False), SKETCH_SCHEMA))
        candidate_keys = hint_shuffle_hash(stage(_find_candidate_docs(sketches)))
        candidates = texts.join(candidate_keys, "doc_key", "semi").dropDuplicates(
            ["doc_key"]
        )
        sets = map_batches(
            candidates, partial(sketch, True), f"{SKETCH_SCHEMA}, shingles array<long>"
        )
        sets = stage(sets.withColumn("node", monotonically_increasing_id()))
        prefixes = stage(_select_prefix_segments(sets))
        assignments = stage(
            _verify_against_hubs(sets, stage(_assign_hubs(prefixes)), threshold)
        )
        hub_links = assignments.filter(_is_core("side")).select(
            "node", col("label").alias("other")
        )
        links = hub_links.unionByName(
            _find_tile_links(sets, prefixes, assignments, threshold)
        )
        doc_stats = sketches.select("doc_key", "set_id", "n_shingles")
        if count_links:
            doc_stats = stage(
                _with_link_counts(
                    doc_stats, sets, prefixes, assignments, threshold, stage
                )
            )
        return store(
            _label_documents(
                doc_stats, sets, connected_components(links, "node", "other"), stage
            )
        )


def _sketch_batches(
    width: int, threshold: Fraction, with_shingles: bool, batches: Batches
) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "text", SKETCHED_BYTES):
        shingles, offsets = build_shingle_sets(batch["text"], width)
        sketches = build_banded_sketches(shingles, offsets, threshold)
        columns = {
            "doc_key": batch["doc_key"],
            "set_id": [
                xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ],
            "n_shingles": np.diff(offsets),
            "n_bands": sketches.value_lengths(),
            "sketches": sketches,
        }
        if with_shingles:
            columns["shingles"] = arrays.to_list_array(shingles.view(np.int64), offsets)
        yield pa.record_batch(columns)


def _explode_segments(sets: DataFrame, owner: Column) -> DataFrame:
    return sets.select(owner.alias("node"), inline("sketches")).select(
        "node", "limit", size("keys").alias("width"), explode("keys").alias("key")
    )


def _find_candidate_docs(sketches: DataFrame) -> DataFrame:
    """Return one `doc_key` per set that shares enough segments with others in at least one band."""
    set_hash = xxhash64("set_id")
    pruned_band_counts = (
        _explode_segments(sketches, set_hash)
        .groupBy("key", "limit")
        .agg(F.min("node").alias("node"), F.max("node").alias("other"))
        .filter("node = other")
        .groupBy("node", "limit")
        .count()
        .filter(col("count") > col("limit"))
        .groupBy("node")
        .agg(count("*").alias("n_lonely_bands"))
    )
    return (
        sketches.groupBy("set_id", "n_bands")
        .agg(F.min("doc_key").alias("doc_key"))
        .join(pruned_band_counts, set_hash == col("node"), "left")
        .filter(zeroifnull("n_lonely_bands") < col("n_bands"))
        .select("doc_key")
    )


def _select_prefix_segments(sets: DataFrame) -> DataFrame:
    """Take each sketch's `limit + 1` rarest segments and keep those shared with another set.

    `oddness` is the fraction of the sketch's segments unique to the set. It is low for central sets.
    """
    segments = _explode_segments(sets, col("node"))
    shared_keys = (
        segments.groupBy("key").agg(count("*").alias("uses")).filter("uses > 1")
    )
    rarity_window = Window.partitionBy("node", "limit").orderBy("uses", "key")
    full_window = rarity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_unique = col("width") - count("*").over(full_window)
    return (
        segments.join(shared_keys, "key")
        .withColumns({"n_private": n_unique, "place": row_number().over(rarity_window)})
        .filter(col("n_private") + col("place") <= col("limit") + 1)
        .select("key", "node", (col("n_private") / col("width")).alias("oddness"))
    )


def _assign_hubs(prefixes: DataFrame) -> DataFrame:
    """Assign a hub to each set that shares a prefix segment: the most central set in its buckets."""
    centres = prefixes.groupBy("key").agg(
        F.min(struct("oddness", "node")).alias("centre"), count("*").alias("n_members")
    )
    hub_candidates = prefixes.join(centres.filter("n_members > 1"), "key")
    return hub_candidates.groupBy("node").agg(F.min("centre")["node"].alias("hub"))


def _verify_against_hubs(
    sets: DataFrame, hubs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each set with its hub's hub and assign a `side`: core if they match, else fringe.

    Core sets use that hub as their `label`; fringe sets use their own node id.
    """
    intersection_size = size(array_intersect("shingles", "hub_shingles")).cast("long")
    numer, denom = threshold.as_integer_ratio()
    is_match = intersection_size * (denom + numer) >= numer * (
        col("n_shingles") + size("hub_shingles")
    )
    two_hop_hubs = hubs.toDF("node", "nearest").join(
        hubs.toDF("nearest", "hub"), "nearest"
    )
    node_shingles = sets.select("node", "shingles")
    return (
        node_shingles.join(hint_shuffle_hash(two_hop_hubs), "node")
        .join(node_shingles.toDF("hub", "hub_shingles").hint("merge"), "hub")
        .withColumn("n_shingles", size("shingles").cast("long"))
        .withColumn("side", 2 * col("hub") + is_match.cast("long"))
        .withColumn("label", when(_is_core("side"), col("hub")).otherwise(col("node")))
        .select("node", "n_shingles", "side", "label")
    )


def _is_core(side_col: str) -> Column:
    return col(side_col) % 2 == 1


def _find_tile_links(
    sets: DataFrame, prefixes: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find spanning links between similar sets that are not already connected through a hub."""

    def find_links(tile: pa.Table) -> pa.Table:
        is_first = tile["is_first"].to_numpy()
        labels = tile["label"].to_numpy()
        links = find_spanning_links(
            *_unpack_shingle_sets(tile), is_first, labels, threshold
        )
        return pa.table(
            [*labels[np.array([*links], int).reshape(-1, 2).T]], ["node", "other"]
        )

    tiles = _group_by_tile(sets, prefixes, assignments, ["label"], within_cores=False)
    return tiles.applyInArrow(find_links, "node long, other long")


def _with_link_counts(
    doc_stats: DataFrame,
    sets: DataFrame,
    prefixes: DataFrame,
    assignments: DataFrame,
    threshold: Fraction,
    stage: Stage,
) -> DataFrame:
    """Add `n_links`, the number of other rows with an identical or similar shingle set."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        is_first = None if tile["is_home"][0].as_py() else tile["is_first"].to_numpy()
        counts = compute_link_counts(
            *_unpack_shingle_sets(tile), is_first, tile["copies"].to_numpy(), threshold
        )
        return pa.table({"set_id": tile["set_id"], "n_links": counts}).filter(
            counts > 0
        )

    n_copies = count_if(col("n_shingles") > 0).alias("copies")
    copy_counts = stage(doc_stats.groupBy("set_id").agg(n_copies))
    weighted = stage(
        assignments.join(sets.select("node", "set_id"), "node").join(
            copy_counts, "set_id"
        )
    )
    tiles = _group_by_tile(
        sets, prefixes, weighted, ["set_id", "copies"], within_cores=True
    )
    duplicate_counts = copy_counts.select(
        "set_id", greatest(col("copies") - 1, lit(0)).alias("n_links")
    )
    partial_counts = duplicate_counts.unionByName(
        tiles.applyInArrow(count_tile_links, "set_id binary, n_links long")
    )
    totals = stage(
        partial_counts.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    )
    return doc_stats.join(totals, "set_id")


def _unpack_shingle_sets(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = arrays.flatten_lists(tile["shingles"].combine_chunks())
    return shingles.view(np.uint64), offsets


def _group_by_tile(
    sets: DataFrame,
    prefixes: DataFrame,
    assignments: DataFrame,
    extra_cols: list[str],
    within_cores: bool,
) -> GroupedData:
    """Group sets by tile, with `extra_cols` from `assignments`. Similar sets share only one tile.

    A set is replicated to every block of each side it shares a segment with. `is_home` marks tiles
    that pair a block with itself; in the others, `is_first` distinguishes the two blocks.
    """
    side_size = F.sum(col("n_shingles") + SET_OVERHEAD)
    block_counts = assignments.groupBy("side").agg(
        ceil(side_size / BLOCK_SHINGLES).alias("n_blocks")
    )
    segment_sides = prefixes.select("key", "node").join(
        assignments.select("node", "side"), "node"
    )
    replicas = (
        segment_sides.join(
            segment_sides.groupBy("key").agg(collect_set("side").alias("hosts")), "key"
        )
        .groupBy("node", "side")
        .agg(explode(array_distinct(flatten(collect_set("hosts")))).alias("host"))
        .filter((col("host") != col("side")) | ~_is_core("side") | within_cores)
        .join(block_counts, "side")
        .join(block_counts.toDF("host", "n_host_blocks"), "host")
        .join(assignments.select("node", *extra_cols), "node")
        .withColumn("host_block", explode(sequence(lit(0), col("n_host_blocks") - 1)))
    )
    source_block = xxhash64("side", pmod(xxhash64("node"), col("n_blocks")))
    target_block = xxhash64("host", "host_block")
    tile = xxhash64(
        least(source_block, target_block), greatest(source_block, target_block)
    )
    return (
        sets.select("node", "shingles")
        .join(hint_shuffle_hash(replicas), "node")
        .withColumns(
            {
                "tile": tile,
                "is_first": source_block < target_block,
                "is_home": source_block == target_block,
            }
        )
        .select("tile", "is_first", "is_home", *extra_cols, "shingles")
        .groupBy("tile")
    )


def _label_documents(
    doc_stats: DataFrame, sets: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Label each document with its component's canonical document key (`first`) and size."""
    nodes = sets.select("node", "set_id")
    roots = components.join(nodes, "node").join(
        nodes.toDF("component", "root_id"), "component"
    )
    grouped_docs = stage(
        doc_stats.filter("n_shingles > 0")
        .join(roots.select("set_id", "root_id"), "set_id", "left")
        .withColumn("group", coalesce("root_id", "set_id"))
        .drop("root_id", "set_id")
    )
    canonical_key = F.min(struct(isnull("doc_key.doc_id"), "doc_key"))["doc_key"].alias(
        "first"
    )
    # Materialize the aggregate so that Spark can split skewed groups in the join below.
    groups = stage(
        grouped_docs.groupBy("group").agg(
            canonical_key, count("*").alias("component_size")
        )
    )
    singleton_cols = {"first": col("doc_key"), "component_size": lit(1)}
    empty_docs = (
        doc_stats.filter("n_shingles = 0").drop("set_id").withColumns(singleton_cols)
    )
    return grouped_docs.join(groups, "group").drop("group").unionByName(empty_docs)
