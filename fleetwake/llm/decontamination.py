"""Benchmark decontamination: find documents that leak a benchmark's test items.

Item n-grams are stored in a BM25 index that is broadcast to every task. Each document is used as a
query to retrieve all items that score above their threshold. Each candidate is then verified by
measuring how much of its question and answer appears verbatim in the document. An item's threshold
is a lower bound on the score of any leak, so retrieval introduces no false negatives.
"""

import math
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from fleetwake.llm import arrays
from fleetwake.llm.bm25 import Bm25Index, CollectionStats
from fleetwake.llm.columns import (
    DOC_KEY_TYPE,
    doc_key,
    text_or_empty,
    filter_by_doc_keys,
)
from fleetwake.llm.word_cache import WordCache
from fleetwake.llm.workspace import (
    Batches,
    ship_package_to_executors,
    map_batches,
    staging,
    store,
)
from fleetwake.operators.joins import estimate_size_bytes, union_by_name

# A term is a run of letters and digits, or one character of Thai, kana or Han, which use no spaces.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
TERM_PATTERN = re.compile(
    rf"[{UNSPACED_SCRIPT_RANGES}]|[^\W_{UNSPACED_SCRIPT_RANGES}]+"
)
# Matches with fewer terms than this occur by chance and do not indicate contamination.
MIN_ENTRY_TERMS = 6
NGRAM_SIZE = 4
MAX_INDEX_BYTES = 8 << 20

LEAK_SCHEMA = (
    f"doc_key {DOC_KEY_TYPE}, item_id long, bm25_share double,"
    " question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Overlap thresholds for deciding whether a document leaks a benchmark item.

    An item has leaked if n-grams shared with the document cover at least `min_overlap` of its
    question and answer terms combined, or `min_question_overlap` of its question terms alone.
    """

    min_overlap: float = 0.5
    min_question_overlap: float = 0.8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per (document, leaked item) pair, with its score and overlap ratios.

    `benchmark` has `item_id` and either `question` and `answer`, or a `text` that is treated as a
    completion task whose last quarter is the answer. Case, punctuation and spacing are ignored.
    Null parts are treated as empty, and an empty part has a null overlap. Items are deduplicated,
    and those shorter than `MIN_ENTRY_TERMS` never match. Null and empty documents never match.

    The benchmark is split by estimated size into shards of about `max_index_bytes`. Each shard takes
    one pass over the documents, which are never shuffled. Scores do not depend on the shard count.
    """
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    texts = docs.select(doc_key().alias("doc_key"), text_or_empty().alias("text"))
    text_cols = ["text"] if "text" in benchmark.columns else ["question", "answer"]
    text_exprs = [
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in text_cols
    ]
    items = benchmark.select(col("item_id").cast("long"), *text_exprs).distinct()
    n_shards = estimate_size_bytes(items) // max_index_bytes + 1
    items = items.withColumn("share", pmod(xxhash64(*items.columns), n_shards))
    leaks = []
    with staging(spark) as stage:
        entries = stage(_extract_entry_ngrams(items, text_cols, criteria))
        totals = entries.agg(count("*"), F.sum(size("phrases"))).first()
        ngram_counts = stage(_count_ngrams(entries))
        for shard in range(n_shards):
            rows = items.filter(col("share") == shard).drop("share").collect()
            collection_stats = CollectionStats(
                *totals, _get_shard_doc_frequencies(ngram_counts, shard)
            )
            finder = spark.sparkContext.broadcast(
                LeakFinder(rows, criteria, collection_stats)
            )
            leaks.append(
                store(
                    map_batches(
                        texts, partial(_find_leaks_in_batches, finder), LEAK_SCHEMA
                    )
                )
            )
            finder.destroy()
    return union_by_name(leaks).select("doc_key.doc_id", "*")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the rows of `docs` that do not leak any benchmark item."""
    contaminated_keys = (
        find_leaks(docs, benchmark, criteria).select("doc_key").distinct()
    )
    return filter_by_doc_keys(docs, contaminated_keys, "anti")


def terms_of(text: str) -> list[str]:
    return TERM_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


class LeakFinder:
    """An n-gram index of benchmark items, each `(item_id, text)` or `(item_id, question, answer)`.

    If the items are one shard of a benchmark, `collection_stats` describes the full benchmark.
    """

    def __init__(
        self,
        items: list[tuple],
        criteria: LeakCriteria,
        collection_stats: CollectionStats | None = None,
    ):
        self._criteria = criteria
        self._numbers: dict[str, int] = {}
        self._items = []
        entries = []
        self._item_of_entry = []
        for item_id, *texts in items:
            parts = _tokenize_question_answer(texts)
            for term in chain(*parts):
                self._numbers.setdefault(term, len(self._numbers))
            question, answer = map(_hashes, parts)
            entries += (
                item_entries := _build_index_entries(question, answer, criteria)
            )
            self._item_of_entry += [len(self._items)] * len(item_entries)
            self._items.append((item_id, question, answer))
        # The last hash represents all out-of-vocabulary terms, which have term id -1.
        self._hashes = _hashes([*self._numbers, ""])
        self._widths = {_width(part) for _, *parts in self._items for part in parts} - {
            0
        }
        self._index = None
        if entries:
            entry_ngrams, min_matches = zip(*entries, strict=True)
            self._phrases = np.unique(np.concatenate(entry_ngrams))
            ngram_ids = [self._phrases.searchsorted(ngrams) for ngrams in entry_ngrams]
            self._index = Bm25Index(ngram_ids, len(self._phrases), collection_stats)
            self._min_shares = self._index.least_shares(np.array(min_matches))

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (row index, item id, best score, question overlap, answer overlap) for each leak."""
        if self._index is None:
            return
        term_ids, offsets = self._words.encode(texts)
        terms = self._hashes[term_ids]
        for row, scores in self._retrieve(terms, offsets).items():
            get_doc_ngrams = cache(
                partial(_sorted_ngrams, terms[offsets[row] : offsets[row + 1]])
            )
            for item_idx, score in scores.items():
                item_id, *parts = self._items[item_idx]
                covered = [_count_covered_terms(part, get_doc_ngrams) for part in parts]
                if self._has_leaked(covered, [len(part) for part in parts]):
                    pairs = zip(covered, parts, strict=True)
                    yield row, item_id, score, *(
                        n / len(p) if len(p) else None for n, p in pairs
                    )

    def _has_leaked(self, covered: list[int], lengths: list[int]) -> bool:
        return sum(covered) >= MIN_ENTRY_TERMS and (
            sum(covered) >= self._criteria.min_overlap * sum(lengths)
            or covered[0]
            >= max(MIN_ENTRY_TERMS, self._criteria.min_question_overlap * lengths[0])
        )

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Query the index with each text's n-grams and return `{row: {item index: best score}}`."""
        queries = []
        for width in self._widths:
            ngrams = _phrases(terms, width)
            ngram_ids = self._phrases.searchsorted(ngrams)
            starts = np.flatnonzero(
                self._phrases.take(ngram_ids, mode="clip") == ngrams
            )
            rows = offsets.searchsorted(starts, "right") - 1
            queries.append(
                (rows << 32 | ngram_ids[starts])[starts + width <= offsets[rows + 1]]
            )
        pairs = np.unique(np.concatenate(queries))
        rows, entry_ids, scores = self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self._min_shares
        )
        candidates = {}
        for i in np.argsort(scores).tolist():
            candidates.setdefault(rows[i], {})[self._item_of_entry[entry_ids[i]]] = (
                scores[i]
            )
        return candidates

    @cached_property
    def _words(self) -> WordCache:
        def encode_words(words: pa.Array) -> pa.Array:
            terms = map(
                terms_of, words.cast(pa.string()).to_numpy(zero_copy_only=False)
            )
            term_ids = (
                [self._numbers.get(term, -1) for term in word_terms]
                for word_terms in terms
            )
            return pa.array(term_ids, pa.list_(pa.int32()), size=len(words))

        return WordCache(arrays.is_blank, encode_words)


def _extract_entry_ngrams(
    items: DataFrame, text_cols: list[str], criteria: LeakCriteria
) -> DataFrame:
    """Return one row per index entry, with its shard (`share`) and n-gram hashes (`phrases`)."""

    def extract_entries(batches: Batches) -> Batches:
        for batch in batches:
            shards, entry_ngrams = [], []
            for item in batch.to_pylist():
                question, answer = map(
                    _hashes, _tokenize_question_answer([item[c] for c in text_cols])
                )
                for ngrams, _ in _build_index_entries(question, answer, criteria):
                    shards.append(item["share"])
                    entry_ngrams.append(ngrams.view(np.int64))
            if shards:
                yield pa.record_batch({"share": shards, "phrases": entry_ngrams})

    return map_batches(items, extract_entries, "share long, phrases array<long>")


def _count_ngrams(entries: DataFrame) -> DataFrame:
    """Count the entries containing each n-gram (`holders`) and collect their shards (`shares`)."""
    ngrams = entries.select("share", explode(array_distinct("phrases")).alias("phrase"))
    return ngrams.groupBy("phrase").agg(
        count("*").alias("holders"), collect_set("share").alias("shares")
    )


def _get_shard_doc_frequencies(ngram_counts: DataFrame, shard: int) -> np.ndarray:
    """Return a shard's n-gram document frequencies, sorted by hash to match its index's n-gram ids."""
    shard_counts = (
        ngram_counts.filter(array_contains("shares", shard)).drop("shares").toArrow()
    )
    return shard_counts["holders"].to_numpy()[
        np.argsort(shard_counts["phrase"].to_numpy().view(np.uint64))
    ]


def _tokenize_question_answer(texts: Sequence[str]) -> list[list[str]]:
    """Return the question and answer terms. For a single text, the last quarter is the answer."""
    parts = [terms_of(text) for text in texts]
    split_idx = len(parts[0]) * 3 // 4
    return parts if parts[1:] else [parts[0][:split_idx], parts[0][split_idx:]]


def _hashes(terms: list[str]) -> np.ndarray:
    return np.fromiter(
        (xxh3_64_intdigest(term.encode()) for term in terms), np.uint64, len(terms)
    )


def _build_index_entries(
    question: np.ndarray, answer: np.ndarray, criteria: LeakCriteria
) -> list[tuple[np.ndarray, int]]:
    """Build (n-grams, minimum match count) entries for the question and for the whole item.

    The count is a lower bound for any leak, since an n-gram covers at most `NGRAM_SIZE` terms.
    """
    entries = []
    for parts, min_overlap in (
        ([question], criteria.min_question_overlap),
        ([question, answer], criteria.min_overlap),
    ):
        if (n_terms := sum(map(len, parts))) >= MIN_ENTRY_TERMS:
            ngrams = np.concatenate(
                [_phrases(part, _width(part)) for part in parts if len(part)]
            )
            min_covered = max(MIN_ENTRY_TERMS, min_overlap * n_terms)
            entries.append((ngrams, math.ceil(min_covered / NGRAM_SIZE)))
    return entries


def _width(part: np.ndarray) -> int:
    return min(NGRAM_SIZE, len(part))


def _phrases(terms: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` consecutive terms, salting the hash with the width."""
    return arrays.rolling_reduce(arrays.hash_pair, terms, width) + np.uint64(width)


def _sorted_ngrams(terms: np.ndarray, width: int) -> np.ndarray:
    return np.sort(_phrases(terms, width))


def _count_covered_terms(
    part: np.ndarray, get_doc_ngrams: Callable[[int], np.ndarray]
) -> int:
    """Count the terms of a question or answer covered by n-grams shared with the document."""
    if not (width := _width(part)):
        return 0
    doc_ngrams = get_doc_ngrams(width)
    part_ngrams = _phrases(part, width)
    match_counts = doc_ngrams.searchsorted(
        part_ngrams, "right"
    ) - doc_ngrams.searchsorted(part_ngrams)
    return np.count_nonzero(np.convolve(match_counts, np.ones(width)))


def _find_leaks_in_batches(finder: Broadcast, batches: Batches) -> Batches:
    names = ["doc_key", "item_id", "bm25_share", "question_overlap", "answer_overlap"]
    for batch in batches:
        if leaks := list(finder.value.leaks(batch["text"])):
            rows, item_ids, *metrics = zip(*leaks, strict=True)
            columns = [
                batch["doc_key"].take(pa.array(rows)),
                pa.array(item_ids, pa.int64()),
            ]
            yield pa.record_batch(
                [*columns, *(pa.array(m, pa.float64()) for m in metrics)], names
            )
