"""Match texts against known licenses by the digest of their canonical form.

The canonical form ignores differences that do not affect a license: case, whitespace, punctuation,
comment and list markers, copyright lines and equivalent spellings. Any other difference, even one
word, prevents a match. Each document is looked up as a whole and also by paragraph and by line, to
find notices embedded in longer texts.

Only DataFrame functions are used. The texts are read once, and only matches are shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from gustlake.llm.common.columns import text_or_empty
from gustlake.llm.licenses.known import iter_license_texts
from gustlake.operators.joins import join_lookup
from gustlake.sources import files

# The start of a line, up to its first letter or digit.
LINE_START_PATTERN = r"(?md)^[^\p{L}\p{N}©\n]*+"
# A copyright line, optionally followed by "all rights reserved".
COPYRIGHT_LINE_PATTERN = (
    r"(?:(?:portions )?copyright:?\h*(?:\(c\)|©|\d{4}|[<\[{])|©|(?<=\()c\)\h*\d{4}).*"
    r"(?:\R[^\p{L}\p{N}\n]*+all rights reserved)?"
)
# The number or letter of a list item; does not match the "v." in "v. 2.0".
LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-z])[.)](?!\S|\s++\d)"
# In reflowed text, a list item follows the end of a clause on the same line.
CLAUSE_END_PATTERN = r"[.:;](?<=\p{L}{2}.)\h++\(?"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]+"

# Patterns for spelling variants found in licenses, mapped to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    r"copyright(\W+)owner": "copyright$1holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    r"&(?<=\s&)(?=\s)": "and",
}


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the ``license`` and ``text`` of common short licenses and standard notices."""
    identifiers, texts = zip(*iter_license_texts(), strict=True)
    return spark.createDataFrame(pa.table({"license": identifiers, "text": texts}))


def catalog_from_files(spark: SparkSession, directory: str) -> DataFrame:
    """Load a catalog from a directory with one file per license, named ``<identifier>[.txt]``."""
    texts = spark.read.text(files.escape_glob(directory), wholetext=True)
    identifier = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts.select(identifier.alias("license"), col("value").alias("text"))


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's ``doc_id``, canonical ``digest``, ``licenses`` and ``is_license_text``.

    ``licenses`` is the sorted list of licenses matching the full text, a paragraph or a line, and
    ``is_license_text`` is true if the full text matches. A text shared by several licenses matches
    all of them.

    Texts without letters or digits, including nulls, match nothing. Rows are deduplicated by id and
    digest, even when the id is null. Catalog rows with a null ``license`` are ignored.
    """
    catalog = builtin_catalog(docs.sparkSession) if catalog is None else catalog
    canonical_catalog = _with_canonical_lines(
        catalog.filter("license IS NOT NULL"), "license"
    )
    license_texts = canonical_catalog.select(
        "license", _remove_newlines(col("lines")).alias("part")
    ).filter("part != ''")
    license_digests = license_texts.select(
        "license", _digest(col("part")).alias("part_digest")
    ).distinct()

    lines = col("lines")
    canonical_docs = _with_canonical_lines(docs, "doc_id").withColumn(
        "digest", _digest(_remove_newlines(lines))
    )
    paragraphs = when(
        lines.contains("\n\n"), transform(split(lines, "\n\n"), _remove_newlines)
    )
    parts = array_union(split(lines, "\n"), coalesce(paragraphs, array()))
    lookup_keys = posexplode(array_prepend(transform(parts, _digest), col("digest")))
    part_digests = canonical_docs.select(
        "doc_id", "digest", lookup_keys.alias("position", "part_digest")
    )

    is_full_text = col("position") == 0
    is_match = col("license").isNotNull()
    lookup_results = join_lookup(part_digests, license_digests, ["part_digest"]).filter(
        is_full_text | is_match
    )
    return lookup_results.groupBy("doc_id", "digest").agg(
        sort_array(collect_set("license")).alias("licenses"),
        bool_or(is_full_text & is_match).alias("is_license_text"),
    )


def _digest(text: Column) -> Column:
    return sha2(text, 256)


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _with_canonical_lines(df: DataFrame, key_col: str) -> DataFrame:
    """Return the key column and ``lines``, the canonical text with newlines preserved."""
    ignore_pattern = rf"{LINE_START_PATTERN}(?:{COPYRIGHT_LINE_PATTERN}|{LIST_MARKER_PATTERN}\h)|{CLAUSE_END_PATTERN}{LIST_MARKER_PATTERN}"
    stripped = df.select(
        key_col,
        regexp_replace(lower(text_or_empty()), ignore_pattern, "").alias("text"),
    )
    text = replaced = col("text")
    for pattern, replacement in EQUIVALENT_SPELLINGS.items():
        replaced = regexp_replace(replaced, pattern, replacement)
    # Check for all spelling variants with one regex so that most texts skip the replacements.
    normalized = when(text.rlike("|".join(EQUIVALENT_SPELLINGS)), replaced).otherwise(
        text
    )
    return stripped.select(
        key_col, regexp_replace(normalized, NON_ALPHANUMERIC_PATTERN, "").alias("lines")
    )
