"""Licence detection by canonical digest, using only built-in DataFrame functions.

Documents and known licences are normalised to the same canonical form, loosely following the SPDX matching
guidelines, and joined on its SHA-256. Each paragraph and line is matched as well as the full text, which detects
notices embedded in other documents. A licence with modified terms has a different digest and never matches.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from candlemill.llm import known_licenses
from candlemill.llm.frames import materialise

# Comment markers, bullets and indentation at the start of a line.
LINE_PREFIX_PATTERN = r"^[^\p{L}\p{N}\n©(]*+"
COPYRIGHT_LINE_PATTERN = r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+\d{4}).*"

# Spelling variants mapped to their canonical forms, written without spaces or hyphens.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
# Replacements for phrases, which may span lines. "All rights reserved" is ignored unless it is the entire text.
ALL_RIGHTS_RESERVED = "allrightsreserved"
PHRASE_REPLACEMENTS = {ALL_RIGHTS_RESERVED: "", "copyrightowner": "copyrightholder"}

# Maximum number of known digests to broadcast; a larger catalogue uses a shuffle join.
MAX_BROADCAST_DIGESTS = 200_000


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match the texts in ``docs`` (``doc_id``, ``text``) against a catalogue (``license``, ``digest``).

    Returns ``doc_id``, the canonical ``digest`` of the full text, the ``license`` matching the full text, if any,
    and a sorted array of all ``licenses`` matching the full text, a paragraph or a line. Other columns are ignored.
    The default catalogue comes from ``build_standard_catalogue``. If several entries share a digest, the name that
    sorts first is used.

    A null text is treated as empty and matches nothing. Rows with the same id (including null) and digest collapse
    into one row. Empty input returns an empty DataFrame.
    """
    catalogue = (
        build_standard_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    lookup = materialise(
        catalogue.groupBy(col("digest").alias("part")).agg(
            F.min("license").alias("found")
        )
    )
    if lookup.count() <= MAX_BROADCAST_DIGESTS:
        lookup = broadcast(lookup)

    texts = docs.select("doc_id", canonicalise_lines(col("text")).alias("lines"))
    # The full text is at position 0, and is not repeated if it is a single paragraph or line.
    segments = array_distinct(
        concat(array("lines"), split("lines", r"\n\n+"), split("lines", r"\n"))
    )
    parts = texts.withColumn("digest", _digest(col("lines"))).select(
        "doc_id", "digest", posexplode(segments)
    )
    matched = parts.select(
        "doc_id", "digest", "pos", _digest(col("col")).alias("part")
    ).join(lookup, "part", "left")
    return (
        matched.filter("pos = 0 OR found IS NOT NULL")
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(col("pos") == 0, col("found"))).alias("license"),
            sort_array(collect_set("found")).alias("licenses"),
        )
    )


def canonicalise_lines(text: Column) -> Column:
    """Lower-case the text, strip copyright lines, keep only letters, digits and newlines, and normalise spelling."""
    lower = replace(F.lower(coalesce(text, lit(""))), lit("&"), lit("and"))
    body = regexp_replace(
        lower, f"(?md){LINE_PREFIX_PATTERN}{COPYRIGHT_LINE_PATTERN}", ""
    )
    return _normalise_spelling(regexp_replace(body, r"[^\p{L}\p{N}\n]+", ""), SPELLINGS)


def build_catalogue(licenses: DataFrame) -> DataFrame:
    """Build a catalogue (``license``, ``digest``) from rows of (``license``, ``text``).

    Texts that are empty after canonicalisation are dropped.
    """
    canonical = licenses.select(
        "license", canonicalise_lines(col("text")).alias("lines")
    ).filter("lines RLIKE '.'")
    return canonical.select("license", _digest(col("lines")).alias("digest"))


def build_standard_catalogue(spark: SparkSession) -> DataFrame:
    """Build the catalogue of common licences, standard notices, SPDX tags and one-line statements."""

    def to_dataframe(entries: dict[str, list[str]]) -> DataFrame:
        rows = (
            struct(lit(name).alias("license"), lit(texts).alias("texts"))
            for name, texts in entries.items()
        )
        df = spark.range(1, numPartitions=1).select(inline(array(*rows)))
        return df.select("license", explode("texts").alias("text"))

    tags = {
        name: [f"SPDX-License-Identifier: {name}"]
        for name in known_licenses.TEXTS | known_licenses.NAMES
    }
    prefixes = map(
        " ".join,
        product(known_licenses.SUBJECTS, known_licenses.VERBS, known_licenses.ARTICLES),
    )
    names = to_dataframe(
        {name: [name, *aliases] for name, aliases in known_licenses.NAMES.items()}
    )
    prefixed_names = names.withColumn("lead", explode(lit(list(prefixes))))
    statements = prefixed_names.select("license", concat_ws(" ", "lead", "text"))
    precomputed = to_dataframe(
        {name: [digest] for name, digest in known_licenses.DIGESTS.items()}
    )
    return build_catalogue(
        to_dataframe(known_licenses.TEXTS).union(to_dataframe(tags)).union(statements)
    ).union(precomputed)


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one licence per file, each named after its file without ``.txt``."""
    files = spark.read.text(directory, wholetext=True)
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalogue(
        files.select(name.alias("license"), col("value").alias("text"))
    )


def _normalise_spelling(text: Column, replacements: dict[str, str]) -> Column:
    for variant, canonical in replacements.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _digest(lines: Column) -> Column:
    """Return the SHA-256 digest of canonical lines, ignoring line breaks."""
    is_rights_notice = btrim(lines, lit("\n")) == ALL_RIGHTS_RESERVED
    return sha2(
        when(is_rights_notice, ALL_RIGHTS_RESERVED).otherwise(
            _normalise_spelling(lines, {"\n": ""} | PHRASE_REPLACEMENTS)
        ),
        256,
    )
