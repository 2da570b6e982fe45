"""Table-level queries for the corpus operators, each taking a SparkSession and a data directory.

The directory contains ``documents``, ``labels`` and ``pages`` as ``<name>.parquet``. Queries return
one row per document or page, with large outputs summarised as counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    nullif,
    sha2,
    size,
)

from gustlake.llm.exact_dedup import find_exact_duplicates
from gustlake.llm.html_text import extract_visible_text
from gustlake.llm.jaccard.join import find_near_duplicates
from gustlake.llm.licenses.scan import scan_licenses
from gustlake.llm.line_dedup import drop_site_boilerplate, url_host
from gustlake.llm.mixing import cyclic_weights, plan_mix
from gustlake.llm.quality import clean_lines
from gustlake.llm.tokens.bpe import encode_and_decode
from gustlake.llm.tokens.flat_files import read_token_files, write_token_files
from gustlake.llm.tokens.pieces import tokenizer_file
from gustlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from gustlake.llm.warc.captures import assemble_captures, resolve_revisits
from gustlake.llm.warc.reader import read_records, list_manifest_archives
from gustlake.llm.warc.writer import PAGE_ID_FIELD, write_archives
from gustlake.sources.inputs import read_table
from gustlake.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = cyclic_weights((5, 2, 1))
TOXICITY_THRESHOLD = 0.7
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOD_TOKEN_ID = 2

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return a predicate for the third of documents held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(_read_texts(spark, data_dir), train_labels)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed lines per rule, and whether it is kept."""
    cleaned = clean_lines(_read_texts(spark, data_dir))
    return cleaned.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "clean_text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized data mix."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = encode_and_decode(
        _read_texts(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    )
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and report how each payload is stored."""
    output_dir = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = read_records(list_manifest_archives(spark, output_dir), payloads=False)
    captures = resolve_revisits(assemble_captures(records))

    def get_page_id(metadata_col: str) -> Column:
        return get(metadata_col, 0)["fields"][PAGE_ID_FIELD].cast("bigint")

    def get_payload_field(name: str) -> Column:
        return coalesce(f"original.response.{name}", f"response.{name}").alias(name)

    return captures.select(
        get_page_id("metadata").alias("page_id"),
        get_payload_field("payload_bytes"),
        get_payload_field("payload_digest"),
        "response.record_type",
        get_page_id("original.metadata").alias("refers_to"),
        "target_uri",
        (1 + size("requests") + size("metadata")).alias("n_records"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    duplicates = find_exact_duplicates(_read_texts(spark, data_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses as a comma-separated string, or null if none."""
    findings = scan_licenses(_read_texts(spark, data_dir))
    return findings.select(
        "doc_id",
        nullif(array_join("licenses", ","), lit("")).alias("licenses"),
        size("licenses").alias("n_licenses"),
        "is_license_text",
        col("digest").alias("canonical_sha256"),
    )


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and drop boilerplate lines repeated across its site."""
    pages = read_table(spark, data_dir, "pages")
    host = url_host(col("url"))
    text = extract_visible_text(col("html"))
    return drop_site_boilerplate(
        pages.select("page_id", host.alias("host"), text.alias("text"))
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back and report each document's token range."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        tokenizer_file(BYTE_TOKENIZER),
        EOD_TOKEN_ID,
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )
