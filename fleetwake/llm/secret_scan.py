"""Incremental secret scanning with a content-addressed ledger, using only Spark built-in functions.

Each file version is identified by the SHA-256 hash of its text (the `blob` column). The ledger
records which rule versions have run on each blob and their findings, storing only offsets and never
the secrets themselves. A scan processes only the (blob, rule version) pairs missing from the
ledger, so each rule scans a given text once, no matter how many paths or commits share it.
"""

import hashlib
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    expr,
    flatten,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from fleetwake.llm.columns import (
    hint_shuffle_hash,
    bind,
    array_cumsum,
    unique_column_name,
    text_or_empty,
)
from fleetwake.llm.workspace import store, write_table
from fleetwake.sources.files import Location

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
MASK = "[REDACTED]"
# Maximum number of 64-bit words in the broadcast bitmap of unscanned blobs.
BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule based on a Java regex.

    Reports the leftmost non-overlapping matches of `pattern` whose capture `group` has at least
    `min_length` characters. The pattern must not match an empty string. A finding spans the whole
    match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Return a fingerprint of the rule definition, so that any edit triggers a rescan."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        """Return an array of this rule's findings in `text`.

        Spark does not expose match offsets, so they are computed as a cumulative sum of match and
        gap lengths.
        """

        def get_lengths(parts: Column) -> Column:
            return transform(parts, lambda part: length(part))

        def get_group_lengths(group: int) -> Column:
            return get_lengths(regexp_extract_all(text, lit(self.pattern), group))

        def to_finding(match: Column) -> Column:
            start = (match["end"] - match["size"]).alias("start")
            return struct(
                lit(self.version).alias("rule"), start, match["end"].alias("end")
            )

        def locate_matches(match_lengths: Column) -> Column:
            gap_lengths = get_lengths(
                F.slice(split(text, self.pattern), 1, F.size(match_lengths))
            )
            ends = array_cumsum(
                zip_with(gap_lengths, match_lengths, lambda gap, size: gap + size)
            )
            group_lengths = (
                get_group_lengths(self.group) if self.group else match_lengths
            )
            matches = arrays_zip(
                ends.alias("end"),
                match_lengths.alias("size"),
                group_lengths.alias("checked"),
            )
            valid_matches = F.filter(
                matches, lambda match: match["checked"] >= self.min_length
            )
            return when(
                F.size(match_lengths) > 0, transform(valid_matches, to_finding)
            ).otherwise(array())

        return bind(get_group_lengths(0), locate_matches)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus the published formats of private keys, JWTs and service credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*+-----(?<=PRIVATE KEY-----)"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*+-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("repository_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[\w-]{10,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet table with one row per scan of a blob.

    Each row stores both the rules that ran and their findings, so a partially failed scan leaves
    only valid rows and the next scan picks up the remaining work.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        location = Location.at(self.spark, self.path)
        location.make_folder()
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(str(location))

    def update(
        self, versions_df: DataFrame, rules: Sequence[SecretRule] = RULES
    ) -> None:
        """Run each rule on the texts in `versions_df` it has not scanned, and append the results.

        After the first scan, pending work is identified from hashes alone, which avoids shuffling
        previously scanned texts.
        """
        rule_versions = array(*(lit(rule.version) for rule in rules))
        scanned_df = (
            self.read().groupBy("blob").agg(flatten(collect_set("rules")).alias("done"))
        )

        def get_pending_scans(blobs_df: DataFrame) -> DataFrame:
            return (
                blobs_df.dropDuplicates(["blob"])
                .join(scanned_df, "blob", "left")
                .withColumn(
                    "rules", array_except(rule_versions, coalesce("done", array()))
                )
                .filter(F.size("rules") > 0)
            )

        texts_df = versions_df.select(
            _blob_hash().alias("blob"), text_or_empty().alias("text")
        )
        if not self.read().isEmpty():
            pending_df = store(
                get_pending_scans(texts_df.select("blob")).select("blob")
            )
            if pending_df.isEmpty():
                return
            texts_df = bloom_prefilter(texts_df, pending_df)
        rule_findings = [
            when(array_contains("rules", rule.version), rule.findings(col("text")))
            for rule in rules
        ]
        new_scans_df = get_pending_scans(texts_df).select(
            "blob",
            "rules",
            flatten(array_compact(array(*rule_findings))).alias("findings"),
        )
        write_table(new_scans_df, Location.at(self.spark, self.path), "append")

    def findings(self, rules: Sequence[SecretRule] = RULES) -> DataFrame:
        """Return each `blob` matched by `rules`, with `findings` sorted by start, then rule."""
        rule_versions = array(*(lit(rule.version) for rule in rules))
        rule_kinds = array(*(lit(rule.kind) for rule in rules))

        def label_finding(finding: Column) -> Column:
            kind = element_at(rule_kinds, finding["place"]).alias("kind")
            return struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        sorted_findings = sort_array(collect_set(struct("start", "place", "end")))
        return (
            self.read()
            .select("blob", inline("findings"))
            .withColumn("place", array_position(rule_versions, col("rule")).cast("int"))
            .filter("place > 0")
            .groupBy("blob")
            .agg(transform(sorted_findings, label_finding).alias("findings"))
        )


def scan_secrets(
    versions_df: DataFrame,
    ledger: SecretLedger,
    rules: Sequence[SecretRule] = RULES,
    output: str = "findings",
) -> DataFrame:
    """Update the ledger and return `versions_df` with each row's findings in the `output` column.

    Only `text` is read. Ids, paths, commits and all other columns pass through, except that an
    existing `output` column is replaced. Each finding has a `kind`, a `start` and an exclusive
    `end`, measured in code points. Null, empty and clean texts get an empty array, and duplicate
    rows get identical findings.
    """
    ledger.update(versions_df, rules)
    blob_col = unique_column_name(versions_df, "blob")
    findings_col = unique_column_name(versions_df, f"{output}_in_blob")
    findings_df = store(ledger.findings(rules)).toDF(blob_col, findings_col)
    return (
        versions_df.withColumn(blob_col, _blob_hash())
        .join(hint_shuffle_hash(findings_df), blob_col, "left")
        .withColumn(output, coalesce(findings_col, array()))
        .drop(blob_col, findings_col)
    )


def redact_secrets(
    docs_df: DataFrame, ledger: SecretLedger, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace each span of overlapping findings in `text` with a single `MASK`.

    Texts without findings, including nulls, are left unchanged.
    """
    findings_col = unique_column_name(docs_df, "findings")
    masked_text = when(
        F.size(findings_col) > 0, _mask_findings(col("text"), col(findings_col))
    )
    scanned_df = scan_secrets(docs_df, ledger, rules, findings_col)
    return scanned_df.withColumn("text", masked_text.otherwise(col("text"))).drop(
        findings_col
    )


def bloom_prefilter(
    rows: DataFrame, blobs_df: DataFrame, n_words: int = BITMAP_WORDS
) -> DataFrame:
    """Filter `rows` to those whose `blob` may be in `blobs_df`, without shuffling `rows`.

    Each blob sets one bit in a fixed-size Bloom filter. There are no false negatives, but the false
    positive rate rises as the filter fills up.
    """
    word_index = pmod(xxhash64("blob"), n_words).alias("word")
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(blob), 58)))")
    bitmap_df = store(blobs_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")))
    is_set = col("bits").bitwiseAND(bit_mask) != 0
    return (
        rows.select("*", word_index)
        .join(broadcast(bitmap_df), "word")
        .filter(is_set)[rows.columns]
    )


def _blob_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _mask_findings(text: Column, findings: Column) -> Column:
    """Redact `text` by joining the gaps between `findings` with `MASK`.

    With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    """
    gap_starts = concat(array(lit(0)), sort_array(findings["end"]))
    gap_ends = concat(findings["start"], array(length(text)))

    def extract_gaps(utf32_text: Column) -> Column:
        def decode_gap(start: Column, end: Column) -> Column:
            gap_bytes = concat(
                lit(BOM_UTF32_BE), utf32_text.substr(4 * start + 1, 4 * (end - start))
            )
            return when(start <= end, decode(gap_bytes, "UTF-32"))

        return zip_with(gap_starts, gap_ends, decode_gap)

    # Use fixed-width UTF-32, since every UTF-8 substring call rescans the text from the start.
    return array_join(bind(encode(text, "UTF-32"), extract_gaps), MASK)
