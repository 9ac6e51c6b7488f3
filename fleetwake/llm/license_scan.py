"""Detect the licence of every file in a directory tree, using only built-in Spark functions.

Licence files, header comments, and any paragraph, line or sentence containing a licence keyword are
matched against templates by cosine similarity of sparse unigram and bigram TF-IDF vectors.
A file with no declaration inherits from the nearest ancestor directory that has a licence file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from fleetwake.llm.columns import bind, text_or_empty
from fleetwake.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from fleetwake.llm.workspace import Stage, staging, store
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.session import create_local_df

UNRECOGNISED = "NOASSERTION"

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/]*|\.(md|txt|rst|lesser))?$"
)
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "cc by",
    "cc-by",
    "cc0",
)
HEADER_COMMENT_PATTERN = (
    r"\A\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:(?:#|//|--|;|%)[^\n]*+\s*+)++)"
)
# Paragraph, line and sentence delimiters.
PASSAGE_SPLIT_PATTERNS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"\n|(?<=[.!?]) ")
# Copyright years and holders are not part of the licence text, so they are stripped before matching.
COPYRIGHT_NOTICE_PATTERN = (
    r"(?m)(?:copyright|©)[ (c)©]{0,9}\d{4}[^\n]{0,80}?(?:\. |$|(?=all rights))"
)


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.75
) -> DataFrame:
    """Return `license`, `similarity` and `declared_in` for each (`doc_id`, `path`, `text`) row.

    `declared_in` is the path of the declaring file, and `inherited` is true if that is a different
    file. `templates` has `license` and `text` columns and defaults to `license_templates.TEMPLATES`.

    A licence grant takes precedence over "all rights reserved", then a wider passage over a narrower
    one. Ties are broken by highest similarity, then licence id, then path. An unmatched licence file
    is reported as `NOASSERTION` and overrides those in ancestor directories. The licence is null if
    no declaration applies. A null text declares nothing, a null path inherits nothing, empty path
    segments are ignored, and duplicate rows get the same result.
    """
    spark = files.sparkSession
    if templates is None:
        templates = create_local_df(spark, TEMPLATES, "license string, text string")
    path = col("path").cast("string")
    is_license_file = coalesce(path.rlike(LICENSE_FILE_PATTERN), lit(False))
    with staging(spark) as stage:
        file_passages = stage(
            files.select(
                col("doc_id").cast("long"),
                path.alias("path"),
                is_license_file.alias("covers_directory"),
                sha2(
                    concat(is_license_file.cast("string"), text_or_empty()), 256
                ).alias("content"),
                _extract_passages(text_or_empty(), is_license_file).alias("passages"),
            )
        )
        best_matches = _find_best_matches(
            file_passages, templates, min_similarity, stage
        )
        declarations = store(
            file_passages.drop("passages")
            .join(best_matches, "content", "left")
            .select("doc_id", "path", "covers_directory", _declaration().alias("own"))
        ).withColumn("directory", _directory_parts(col("path")))
    resolved = coalesce("own", "above")
    return declarations.join(
        _find_nearest_declarations(declarations), "directory", "left"
    ).select(
        "doc_id",
        "path",
        resolved["license"].alias("license"),
        (-resolved["unlikeness"]).alias("similarity"),
        resolved["path"].alias("declared_in"),
        (isnull("own") & isnotnull("above")).alias("inherited"),
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract lowercased passages that may declare a licence, grouped by `scope`, widest first."""

    def has_keyword(passage: Column) -> Column:
        return greatest(*(passage.contains(keyword) for keyword in LICENSE_KEYWORDS))

    def split_passages(lower_text: Column) -> Column:
        header = F.filter(
            array(regexp_extract(lower_text, HEADER_COMMENT_PATTERN, 0)), has_keyword
        )
        scopes = array(
            when(is_license_file, array(lower_text)).otherwise(header),
            *(
                array_distinct(F.filter(split(lower_text, sep), has_keyword))
                for sep in PASSAGE_SPLIT_PATTERNS
            ),
        )
        return when(is_license_file | has_keyword(lower_text), scopes)

    return bind(lower(text), split_passages)


def _term_weights(texts: DataFrame, key_col: str) -> DataFrame:
    """Compute sublinear unigram and bigram term frequencies of lowercase `text`, per `key_col`."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    cleaned_text = regexp_replace(
        regexp_replace("text", COPYRIGHT_NOTICE_PATTERN, " "), "licence", "license"
    )
    words = regexp_extract_all(cleaned_text, lit(r"[\p{L}\p{N}]+"), 0)
    terms = texts.select(key_col, explode(bind(words, append_bigrams)).alias("term"))
    return terms.groupBy(key_col, "term").agg((1 + log(count("*"))).alias("tf"))


def _find_best_matches(
    file_passages: DataFrame, templates: DataFrame, min_similarity: float, stage: Stage
) -> DataFrame:
    """Return the top-ranked `match` per `content` hash. Each distinct passage is scored once."""
    passages = (
        file_passages.select("content", posexplode("passages").alias("scope", "texts"))
        .select("content", "scope", explode("texts").alias("text"))
        .withColumn("passage", unhex(md5("text")))
    )
    scores = compute_cosine_similarities(
        passages.select("passage", "text").distinct(), templates, stage
    )
    sort_key = struct(
        (col("license") == ALL_RIGHTS_RESERVED).cast("int").alias("vagueness"),
        "scope",
        (-col("similarity")).alias("unlikeness"),
        "license",
    )
    return (
        passages.drop("text")
        .distinct()
        .join(scores.filter(col("similarity") >= min_similarity), "passage")
        .groupBy("content")
        .agg(F.min(sort_key).alias("match"))
    )


def compute_cosine_similarities(
    passages: DataFrame, templates: DataFrame, stage: Stage = store
) -> DataFrame:
    """Compute the `similarity` of each `passage` to each `license` template it shares a term with.

    IDF is based on the number of licences that use a term. Out-of-vocabulary terms get the highest
    IDF and contribute only to the norm of the passage vector.
    """
    templates = (
        templates.select("license", lower("text").alias("text")).dropna().distinct()
    )
    templates = templates.select(
        struct("license", md5("text")).alias("template"), "text"
    )
    template_terms = stage(_term_weights(templates, "template"))
    n_licenses = template_terms.select("template.license").distinct().count()
    doc_freqs = stage(
        template_terms.groupBy("term").agg(
            count_distinct("template.license").alias("n_users")
        )
    )
    doc_freqs = broadcast_if_small(doc_freqs)
    tf_idf = col("tf") * (1 + log((1 + n_licenses) / (1 + zeroifnull("n_users"))))

    def build_unit_vectors(terms: DataFrame, key_col: str) -> DataFrame:
        entry = when(isnotnull("n_users"), struct("term", tf_idf.alias("weight")))
        return (
            terms.join(doc_freqs, "term", "left")
            .groupBy(key_col)
            .agg(
                sqrt(F.sum(tf_idf**2)).alias("norm"),
                collect_list(entry).alias("entries"),
            )
            .select(key_col, "norm", inline("entries"))
            .select(
                key_col,
                "term",
                (col("weight") / col("norm")).alias(f"{key_col}_weight"),
            )
        )

    similarity = F.round(F.sum(col("passage_weight") * col("template_weight")), 6)
    return (
        build_unit_vectors(_term_weights(passages, "passage"), "passage")
        .join(
            broadcast_if_small(stage(build_unit_vectors(template_terms, "template"))),
            "term",
        )
        .groupBy("passage", "template")
        .agg(similarity.alias("similarity"))
        .select("passage", "template.license", "similarity")
    )


def _declaration() -> Column:
    """Build a struct of a file's own match and its path. The lowest struct takes precedence."""
    unrecognised = struct(
        lit(2).alias("vagueness"),
        lit(0).alias("scope"),
        lit(None).cast("double").alias("unlikeness"),
        lit(UNRECOGNISED).alias("license"),
    )
    file_match = coalesce("match", when(col("covers_directory"), unrecognised))
    return file_match.withField("path", col("path"))


def _directory_parts(path: Column) -> Column:
    """Split a path into its directory segments, excluding the file name."""
    segments = array_remove(split(path, "/"), "")
    return F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))


def _find_nearest_declarations(declarations: DataFrame) -> DataFrame:
    """Find the nearest declaration (`above`) in each distinct `directory` or its ancestors."""
    licensed_dirs = (
        declarations.filter("covers_directory")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min("own").alias("declaration"))
    )
    return (
        declarations.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
        .join(licensed_dirs, "ancestor")
        .groupBy("directory")
        .agg(max_by("declaration", "depth").alias("above"))
    )
