"""Detect the license of each file in a tree from its own notice, falling back to its directory.

License files (``LICENSE``, ``COPYING``, etc.) are compared in full. Other files are compared by
their *header*: the sentences and lines that mention licensing, anywhere in the text. Because some
of these may be ordinary prose, a header is compared both in full and in *parts*: single sentences,
runs of adjacent sentences, and overlapping windows at multiple scales. Each part of a distinct
notice is converted to a sparse TF-IDF vector of unigrams and bigrams, joined to the templates on
term, and assigned the license with the highest cosine similarity. A file gets the license of its
best part. Unmatched files inherit from the nearest ancestor directory with a license file, found
by joining on each directory's ancestors.

The texts are scanned once, and only notices and paths are shuffled.

A license file that matches no template marks its directory as :data:`UNKNOWN_LICENSE`, which blocks
inheritance from higher directories. Ties, and multiple license files in one directory, are resolved
by highest similarity and then by license name. Null or empty texts have no notice, and long texts
are not truncated. A null path inherits nothing. Every input row produces a result, including
duplicates, and other columns are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.llm.corpus import (
    bind_once,
    broadcast_if_small,
    literal_rows,
    text_or_empty,
)
from linkflow.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from linkflow.operators.joins import null_safe_join
from linkflow.operators.ranking import best_per
from linkflow.runtime import materialise

UNKNOWN_LICENSE = "NOASSERTION"
MIN_SIMILARITY = 0.4
# The full SPDX list has about a million postings of roughly 50 bytes each.
MAX_BROADCAST_POSTINGS = 2_000_000

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-.](lesser|lib|apache|mit|md|rst|txt))*\z"
)
# Substrings that mark a sentence as part of a license notice.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "permit",
    "distribut",
    "warrant",
    "software",
    "disclaimer",
    "contributors",
    "public domain",
    "creative commons",
    "cc by",
    "cc0",
)


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    return literal_rows(spark, TEMPLATES, "license", "text")


def extract_license_header(text: Column) -> Column:
    """Extract all sentences and lines containing a license keyword, or null if there are none.

    Matches are lowercased and returned one per line, with a blank line between non-adjacent ones.
    """

    def has_keyword(lower_text: Column) -> Column:
        return F.exists(
            F.lit(list(LICENSE_KEYWORDS)),
            lambda keyword: F.contains(lower_text, keyword),
        )

    def extract_notice(lower_text: Column) -> Column:
        sentences = F.split(lower_text, r"\n|[.!?] ")
        lines = F.transform(
            sentences, lambda s: F.when(has_keyword(s), s).otherwise("")
        )
        header = F.regexp_replace(F.array_join(lines, "\n"), r"\n{3,}", "\n\n")
        return F.when(has_keyword(lower_text), F.btrim(header, F.lit("\n")))

    return bind_once(F.lower(text), extract_notice)


def _split_notices(notices: DataFrame) -> DataFrame:
    """Return the ``text`` to compare per ``notice`` and ``part``. License files are not split.

    A header yields its runs of adjacent sentences, plus sliding windows of 1, 2, 4, ... sentences
    up to its full length. Windows overlap by half, so every passage fits in a window less than
    four times its length.
    """
    runs = F.col("runs")
    lines = F.col("lines")
    size = F.col("size")
    headers = notices.where(~F.col("is_license_file")).select(
        "notice",
        F.split("text", "\n\n").alias("runs"),
        F.split("text", "\n+").alias("lines"),
    )
    exponents = F.sequence(F.lit(0), F.ceil(F.log2(F.size(lines))).cast("int"))
    window_sizes = F.transform(
        exponents, lambda exponent: F.pow(2, exponent).cast("int")
    )
    stride = F.ceil(size / 2).cast("int")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(lines) - size + stride, F.lit(1)), stride
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice(lines, start, size), "\n")
    )
    texts = F.when(size == 1, F.concat(lines, runs)).otherwise(windows)
    parts = headers.withColumn("size", F.explode(window_sizes)).select(
        "notice", "size", F.posexplode(F.array_distinct(texts)).alias("place", "text")
    )
    license_files = notices.where("is_license_file").select(
        "notice", F.lit(0).alias("part"), "text"
    )
    return license_files.union(
        parts.select("notice", F.xxhash64("size", "place"), "text")
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` (1 + log(count)) per key and hashed ``term``."""

    def build_ngrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"), 0
    )
    exploded = texts.select(
        *keys, F.explode(bind_once(words, build_ngrams)).alias("term")
    )
    grouped = exploded.groupBy(*keys, F.xxhash64("term").alias("term"))
    return grouped.agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(templates: DataFrame) -> DataFrame:
    """Build an inverted index with the ``idf`` and L2-normalized ``weight`` per term and template.

    Each license's SPDX tag is added as a template. Document frequency counts distinct licenses.
    """
    labeled = templates.where(F.col("license").isNotNull())
    spdx_tag = F.concat(F.lit("SPDX-License-Identifier: "), "license")
    texts = labeled.select(
        "license", F.explode(F.array(text_or_empty(), spdx_tag)).alias("text")
    ).distinct()
    term_freqs = _term_frequencies(
        texts.withColumn("template", F.xxhash64("text")), "license", "template"
    )
    num_licenses = labeled.select("license").distinct().count()
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weighted = term_freqs.withColumn(
        "idf", 1 + F.log((1 + num_licenses) / (1 + doc_freq))
    )
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("license", "template")))
    return weighted.select(
        "term", "idf", "license", "template", (weight / norm).alias("weight")
    )


def match_notices(
    notices: DataFrame,
    templates: DataFrame,
    min_similarity: float,
    part_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``license`` and ``similarity`` for each ``notice`` whose ``text`` matches a template.

    Out-of-vocabulary terms get the minimum IDF. "All rights reserved" often appears alongside a
    license, so it is used only when no license matches.

    A notice may span multiple rows, identified by ``part_columns``. Parts are ranked by squared
    cosine similarity times vector norm, so a complete notice outranks a fragment that resembles a
    related license.
    """
    keys = ["notice", *part_columns]
    index = materialise(_build_template_index(templates))
    term_freqs = _term_frequencies(notices, *keys)
    idf = broadcast_if_small(
        index.select("term", "idf").distinct(), MAX_BROADCAST_POSTINGS
    )
    tfidf = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    norm = F.sqrt(F.sum(tfidf**2).over(Window.partitionBy(*keys)))
    vectors = term_freqs.join(idf, "term", "left").select(
        *keys, "term", (tfidf / norm).alias("own"), norm.alias("norm")
    )
    cosine = F.round(F.sum(F.col("own") * F.col("weight")), 6)
    scores = (
        vectors.join(
            broadcast_if_small(index.drop("idf"), MAX_BROADCAST_POSTINGS), "term"
        )
        .groupBy(*keys, "license", "template")
        .agg(cosine.alias("similarity"), F.round(F.max("norm"), 6).alias("norm"))
        .where(F.col("similarity") >= min_similarity)
    )
    sort_keys = {
        "reserves": scores.license == RIGHTS_RESERVED,
        "weakness": -(scores.similarity**2) * scores.norm,
        "gap": -scores.similarity,
    }
    best_matches = best_per(
        scores.withColumns(sort_keys), ["notice"], [*sort_keys, "license"]
    )
    return best_matches.select("notice", "license", "similarity")


def _directory_segments(path: Column) -> Column:
    """Split a file path into directory segments, dropping empty and ``.`` segments."""
    segments = F.split(path, "/")
    return F.filter(
        F.slice(segments, 1, F.size(segments) - 1), lambda name: ~name.isin("", ".")
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the license and path of the nearest license file at or above each ``directory``."""
    declared = files.where("is_license_file").select(
        F.col("directory").alias("ancestor"),
        (-F.coalesce("similarity", F.lit(0.0))).alias("gap"),
        F.coalesce("license", F.lit(UNKNOWN_LICENSE)).alias("directory_license"),
        F.col("path").alias("license_path"),
    )
    declared = best_per(declared, ["ancestor"], ["gap", "directory_license"])
    directories = (
        files.select("directory").where(F.col("directory").isNotNull()).distinct()
    )
    ancestor_levels = directories.withColumn(
        "up", F.explode(F.sequence(F.lit(0), F.size("directory")))
    )
    ancestor = F.slice("directory", 1, F.size("directory") - F.col("up"))
    candidates = null_safe_join(
        ancestor_levels.withColumn("ancestor", ancestor),
        declared,
        ["ancestor"],
        "inner",
    )
    nearest = best_per(candidates.drop("ancestor", "gap"), ["directory"], ["up"])
    return nearest.drop("up")


def scan_licenses(
    files: DataFrame,
    templates: DataFrame,
    id_column: str = "doc_id",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the ``license`` and its origin for each file (id, ``path``, ``text``).

    ``origin`` is ``license file``, ``header``, ``inherited`` or ``none``. ``similarity`` is the
    cosine similarity of the file's own notice, ``license_path`` is the nearest license file, and
    ``conflict`` indicates whether that file declares a different license.
    """
    path = F.col("path").cast("string")
    text = text_or_empty()
    is_license_file = F.coalesce(path.rlike(LICENSE_FILE_PATTERN), F.lit(False))
    extracted = materialise(
        files.select(
            F.col(id_column).alias("id"),
            path.alias("path"),
            is_license_file.alias("is_license_file"),
            F.when(is_license_file, text)
            .otherwise(extract_license_header(text))
            .alias("text"),
        )
    )
    notice_hash = F.md5(F.concat(F.col("is_license_file").cast("string"), "text"))
    extracted = extracted.withColumns(
        {"notice": notice_hash, "directory": _directory_segments(F.col("path"))}
    )
    with_notice = extracted.where(F.col("text").isNotNull())
    notices = with_notice.groupBy("notice", "is_license_file").agg(
        F.first("text").alias("text")
    )
    matches = materialise(
        match_notices(_split_notices(notices), templates, min_similarity, ["part"])
    )
    file_licenses = with_notice.join(matches, "notice", "left").unionByName(
        extracted.where(F.col("text").isNull()), allowMissingColumns=True
    )

    detected = F.col("license")
    inherited = F.col("directory_license")
    detected = F.when(
        F.col("is_license_file"), F.coalesce(detected, F.lit(UNKNOWN_LICENSE))
    ).otherwise(detected)
    origin = (
        F.when(F.col("is_license_file"), "license file")
        .when(detected.isNotNull(), "header")
        .when(inherited.isNotNull(), "inherited")
        .otherwise("none")
    )
    return null_safe_join(
        file_licenses, _resolve_inherited_licenses(file_licenses), ["directory"]
    ).select(
        F.col("id").alias(id_column),
        "path",
        F.coalesce(detected, inherited).alias("license"),
        origin.alias("origin"),
        "similarity",
        "license_path",
        F.coalesce(detected != inherited, F.lit(False)).alias("conflict"),
    )
