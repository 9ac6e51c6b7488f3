"""Quality rules whose cutoffs carry a statistical guarantee. Only built-in functions are used.

The rules tighten together, in `LEVELS` steps from lenient to strict. For each stratum, labelled
documents test each level's hypothesis "it rejects more than `max_false_rejection` of the good
documents" with an exact binomial test (Angelopoulos et al., "Learn then Test", 2021). The error
probability is divided among all strata and levels (Bonferroni), so the guarantee holds for all of
them at once, and any level that passes may be chosen.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    col,
    count_if,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetwake.llm.columns import bind, doc_key, text_or_empty, filter_by_doc_keys
from fleetwake.llm.workspace import store

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
N_STRICTNESS_LEVELS = 10

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document in which `count` is more than a cutoff times `per`."""

    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return self.lenient + (self.strict - self.lenient) * (level - 1) / (
            N_STRICTNESS_LEVELS - 1
        )

    def rejects(self, level: Column) -> Column:
        return col(self.count) > self.cutoff(level) * col(self.per)


RULES = {
    "symbols": QualityRule("n_symbols", "n_words", 1.0, 0.1),
    "capitals": QualityRule("n_capitals", "word_chars", 0.65, 0.2),
    "digits": QualityRule("n_digits", "word_chars", 0.7, 0.25),
    "repeated_lines": QualityRule("n_dup_lines", "n_lines", 0.75, 0.3),
    "repeated_words": QualityRule("n_repeat_words", "n_words", 0.5, 0.32),
    "word_length": QualityRule("word_chars", "n_words", 30.0, 12.0),
}


@dataclass(frozen=True)
class FalseRejectionBound:
    """With this `confidence`, the rules reject at most `max_false_rejection` of the good documents
    that pass the base checks, in every value of the column `stratum`.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Each document's `text_signals`, its stratum's `level`, its `failed_rules`, and `kept`.

    `labels` has `doc_id` and `quality` (1 is good) for a random holdout of the documents. A null
    stratum is one of its own. A stratum with too few labels for the guarantee has no level, and
    only the base checks apply to it. Null and empty texts fail those. Repeated rows are judged
    alike.
    """
    signals = store(compute_text_signals(docs, guarantee.stratum))
    levels = store(calibrate(signals, labels, guarantee))
    chosen = levels.select(col("stratum").alias("calibrated"), "level")
    failures = [when(rule.rejects(col("level")), name) for name, rule in RULES.items()]
    return (
        signals.join(chosen, col("stratum").eqNullSafe(col("calibrated")), "left")
        .drop("calibrated")
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps."""

    def key(document: Column, stratum: str) -> Column:
        return struct(
            document.alias("document"), col(stratum).cast("string").alias("stratum")
        )

    rejected = evaluate_quality(docs, labels, guarantee).filter(~col("kept"))
    keys = rejected.select(key(col("doc_key"), "stratum").alias("doc_key")).distinct()
    return filter_by_doc_keys(
        docs, keys, "left_anti", key(doc_key(), guarantee.stratum)
    )


def compute_text_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """The counts that the rules look at, and `base_failed` for texts too short or too repetitive.

    `n_dup_lines` counts the lines with a word that equal an earlier line. `n_repeat_words` counts
    the words in any three in a row that the text has twice.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind(words, _count_repeated_ngrams),
    }
    named = (count.cast("long").alias(name) for name, count in counts.items())
    # Filters stay above a generator. Pushed below it, each would count everything once more.
    signals = inline(array(struct(*named)))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (
        docs.select(
            doc_key().alias("doc_key"),
            col(stratum).cast("string").alias("stratum"),
            text_or_empty().alias("text"),
        )
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .select("doc_key.doc_id", "doc_key", "stratum", signals)
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _count_repeated_ngrams(words: Column) -> Column:
    """Sorting a text's windows puts equal ones side by side, with no shuffle and no search."""
    n_windows = size(words) - 2
    windows = transform(
        F.slice(words, 1, n_windows),
        lambda word, i: struct(
            xxhash64(word, words[i + 1], words[i + 2]).alias("hash"), i.alias("at")
        ),
    )

    def repeated(in_order: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            before = get(in_order, i - 1)["hash"]
            after = get(in_order, i + 1)["hash"]
            return (window["hash"] == before) | (window["hash"] == after)

        return F.filter(in_order, has_twin)["at"]

    covered = transform(
        bind(sort_array(windows), repeated), lambda at: sequence(at, at + 2)
    )
    return when(n_windows > 1, size(array_distinct(flatten(covered)))).otherwise(0)


def calibrate(
    signals: DataFrame, labels: DataFrame, guarantee: FalseRejectionBound
) -> DataFrame:
    """Per `stratum`, the certified `level` with the fewest labelled errors, and its evidence.

    The most lenient level wins a tie. A repeated document counts once; an id that is labelled both
    good and bad counts as good, and null labels are ignored.
    """
    verdicts = labels.filter(col("quality").isNotNull()).groupBy("doc_id")
    holdout = (
        signals.filter(~col("base_failed"))
        .join(verdicts.agg(bool_or(col("quality") == 1).alias("good")), "doc_id")
        .distinct()
        .withColumn("level", explode(sequence(lit(1), lit(N_STRICTNESS_LEVELS))))
    )
    good = col("good")
    rejected = greatest(*(rule.rejects(col("level")) for rule in RULES.values()))
    trials = store(
        holdout.groupBy("stratum", "level").agg(
            count_if(good).alias("n_good"),
            count_if(good & rejected).alias("n_good_rejected"),
            count_if(good == rejected).alias("n_errors"),
        )
    )
    significance = (1 - guarantee.confidence) / max(1, trials.count())
    p_value = binomial_cdf(
        col("n_good_rejected"), col("n_good"), guarantee.max_false_rejection
    )
    place = row_number().over(
        Window.partitionBy("stratum").orderBy("n_errors", "level")
    )
    cutoffs = [rule.cutoff(col("level")).alias(name) for name, rule in RULES.items()]
    return (
        trials.withColumn("p_value", p_value)
        .filter(col("p_value") <= significance)
        .withColumn("place", place)
        .filter("place = 1")
        .select(*trials.columns, "p_value", struct(*cutoffs).alias("cutoffs"))
    )


def binomial_cdf(events: Column, trials: Column, rate: float) -> Column:
    """The exact chance of at most `events` in `trials`. Terms are built up as logarithms."""

    def state(log_term: Column, earlier: Column) -> Column:
        return struct(
            log_term.alias("log_term"), (earlier + exp(log_term)).alias("sum")
        )

    def add_term(so_far: Column, k: Column) -> Column:
        step = log((trials - k + 1) / k) + math.log(rate / (1 - rate))
        return state(so_far["log_term"] + step, so_far["sum"])

    counts = F.filter(sequence(lit(0).cast("long"), events), lambda k: k > 0)
    return aggregate(counts, state(trials * math.log1p(-rate), lit(0.0)), add_term)[
        "sum"
    ]
