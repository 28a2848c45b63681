"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Notices are extracted from the full text and scored against the templates by cosine similarity of
sparse unigram and bigram TF-IDF vectors, computed as a join on terms. Files with identical notices
are scored once. Inheritance is resolved by joining each directory's ancestors to the directories
that contain a licence file. Only notices and paths are shuffled, and everything runs in the JVM.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from gatecast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from gatecast.plans.lookup import LookupTable, look_up
from gatecast.plans.staging import stage
from gatecast.sources.tables import create_local_dataframe

# Assigned to a licence file that matches no template. It still overrides licences from parent directories.
UNRECOGNIZED = "NOASSERTION"

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)

# A legal line contains one of these keywords. A header is a run of legal lines with gaps of at most five lines.
LEGAL_KEYWORDS = (
    "cc0",
    "copyright",
    "licen",
    "permission",
    "public domain",
    "redistribut",
    "rights reserved",
    "warrant",
)
LEGAL_LINE_PATTERN = f"(?=.*?(?:{'|'.join(LEGAL_KEYWORDS)})).*+"
HEADER_PATTERN = rf"(?md)^{LEGAL_LINE_PATTERN}(?:(?:\n.*+){{0,5}}?\n{LEGAL_LINE_PATTERN}){{0,100}}(?:\n.*+)?"

WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.\d++)?"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.5,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return ``id_column, path, license, similarity, origin, license_path`` for each ``path, text`` input row.

    ``origin`` is ``header``, ``license_file``, ``inherited``, or ``none`` if no licence is found.
    ``license_path`` is the file that declares the licence. If there are several matches, the one with
    the most text overlap with its template is chosen, with ties broken by licence name and path.

    A null or empty text has no notice, and a row with a null path inherits no licence. Null ids and
    duplicate rows are preserved, and other columns are ignored. The templates are broadcast.
    """
    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
    listing = files.select(
        col(id_column).alias("id"),
        "path",
        regexp_replace("path", "[^/]*+$", "").alias("directory"),
        is_license_file.alias("is_license_file"),
        lower("text").alias("text"),
    )
    listing = stage(
        listing.withColumn("notices", _extract_notices()).drop("text"), "notices"
    )

    distinct_notices = listing.where("notices IS NOT NULL").select("notices").distinct()
    join_key = "unhex(sha2(to_json(notices), 256))"
    passages = distinct_notices.selectExpr(
        f"{join_key} AS key", "posexplode(notices) AS (passage_no, passage)"
    )
    match_lookup = LookupTable.measure(
        stage(_find_best_matches(passages, templates, min_similarity), "matches")
    )
    fallback_match = f"named_struct('rank', 1D, 'license', '{UNRECOGNIZED}', 'similarity', double(NULL))"
    matched = look_up(listing, {"match": (join_key, match_lookup)}).drop("notices")
    matched = matched.withColumn(
        "match", expr(f"IF(is_license_file, coalesce(match, {fallback_match}), match)")
    )

    inherited_lookup = LookupTable.measure(
        stage(_resolve_inherited_licenses(matched), "inherited")
    )
    effective_license = "IF(match IS NULL, inherited, struct(match, path))"
    return look_up(matched, {"inherited": ("directory", inherited_lookup)}).select(
        col("id").alias(id_column),
        "path",
        expr(f"{effective_license}.match.license AS license"),
        expr(f"{effective_license}.match.similarity AS similarity"),
        expr(
            "CASE WHEN is_license_file THEN 'license_file' WHEN match IS NOT NULL THEN 'header'"
            " WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin"
        ),
        expr(f"{effective_license}.path AS license_path"),
    )


def _extract_notices() -> Column:
    """Extract candidate licence passages from the lower-cased ``text`` column, or null if there are none.

    Candidates are the headers, each legal line (alone, with the next line, and split into sentences),
    and the full text of a licence file.
    """
    text = col("text")
    lines = regexp_extract_all(text, lit(f"(?md)^{LEGAL_LINE_PATTERN}"), 0)
    sentences = flatten(transform(lines, lambda line: split(line, r"(?<=[.!?])\s+")))
    passages = concat(
        regexp_extract_all(text, lit(HEADER_PATTERN), 0),
        lines,
        regexp_extract_all(text, lit(rf"(?md)^(?=({LEGAL_LINE_PATTERN}\n.++))"), 1),
        F.filter(sentences, lambda sentence: sentence.rlike("|".join(LEGAL_KEYWORDS))),
        array_compact(array(when(col("is_license_file"), text))),
    )
    has_legal_keyword = greatest(
        *(text.contains(keyword) for keyword in LEGAL_KEYWORDS)
    )
    return when(has_legal_keyword | col("is_license_file"), array_distinct(passages))


def _term_frequencies(passages: DataFrame) -> DataFrame:
    """Replace ``passage`` with ``term, tf``: the log-scaled frequency of each of its unigrams and bigrams."""
    keys = [name for name in passages.columns if name != "passage"]
    words = passages.select(
        *keys, regexp_extract_all(lower("passage"), lit(WORD_PATTERN), 0).alias("words")
    )
    bigrams = "array_compact(transform(words, (word, i) -> concat(word, ' ', get(words, i + 1))))"
    terms = words.selectExpr(*keys, f"explode(concat(words, {bigrams})) AS term")
    return terms.groupBy(*keys, "term").agg(expr("1 + ln(count(*)) AS tf"))


def _find_best_matches(
    passages: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return ``key, match`` with the best template match for each key that reaches ``min_similarity``."""
    rows = [
        (name, i, text)
        for name, variants in templates.items()
        for i, text in enumerate(variants)
    ]
    vectors = _term_frequencies(
        create_local_dataframe(
            passages.sparkSession, rows, "license string, no int, passage string"
        )
    )

    # Document frequency counts the licences that use a term. Out-of-vocabulary terms get the maximum IDF.
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    vectors = vectors.withColumn("idf", log1p(len(templates) / doc_freq)).withColumn(
        "weight", expr("tf * idf")
    )
    template_norm = sqrt(
        F.sum(expr("weight * weight")).over(Window.partitionBy("license", "no"))
    )
    postings = vectors.withColumn("norm", template_norm).groupBy("term", "idf")
    postings = postings.agg(
        collect_list(struct("license", "no", "norm", "weight")).alias("postings")
    )

    terms = _term_frequencies(passages).join(broadcast(postings), "term", "left")
    terms = terms.withColumn(
        "own", expr(f"tf * coalesce(idf, log1p({len(templates)}))")
    )
    passage_norm = sqrt(
        F.sum(expr("own * own")).over(Window.partitionBy("key", "passage_no"))
    )
    products = terms.withColumn("share", col("own") / passage_norm).selectExpr(
        "*", "inline(postings)"
    )
    similarities = products.groupBy("key", "passage_no", "license", "no", "norm")
    similarities = similarities.agg(
        expr("round(sum(share * weight / norm), 9) AS similarity")
    )

    overlap_score = expr("round(similarity * similarity * ln(1 + norm), 9)")
    rank = (
        when(col("license") == ALL_RIGHTS_RESERVED, 0.0)
        .otherwise(-overlap_score)
        .alias("rank")
    )
    candidates = similarities.where(col("similarity") >= min_similarity)
    return candidates.groupBy("key").agg(
        F.min(struct(rank, "license", "similarity")).alias("match")
    )


def _resolve_inherited_licenses(matched: DataFrame) -> DataFrame:
    """For each directory, return the match and path of the best licence file in its nearest ancestor that has one."""
    licensed_dirs = (
        matched.where("is_license_file")
        .groupBy("directory")
        .agg(expr("min(struct(match, path))"))
    )
    path_parts = (
        matched.select("directory")
        .distinct()
        .selectExpr("directory", "split(directory, '/') AS parts")
    )
    ancestors_expr = "transform(parts, (part, depth) -> array_join(array_append(slice(parts, 1, depth), ''), '/'))"
    ancestors = path_parts.selectExpr(
        "directory", f"posexplode({ancestors_expr}) AS (depth, ancestor)"
    )
    joined = look_up(
        ancestors,
        {"stated": ("ancestor", LookupTable.measure(stage(licensed_dirs, "licensed")))},
    )
    return (
        joined.where("stated IS NOT NULL")
        .groupBy("directory")
        .agg(max_by("stated", "depth").alias("stated"))
    )
