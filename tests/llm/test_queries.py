"""Tests for the built-in corpus queries and the pipeline on sample and empty tables."""

import base64
import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gustlake.llm import queries
from gustlake.llm.tokens.pieces import tokenizer_file
from gustlake.sources.scratch import materialize
from tests.comparing import as_tuples, assert_rows_equal
from tests.llm import test_jaccard
from tests.llm.corpus import collect_by_id, ascii_lower

QUERIES = [
    queries.line_quality,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.warc_captures,
    queries.jaccard_components,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.license_findings,
    queries.site_boilerplate,
    queries.token_files,
    corpus_pipeline.run,
]


def column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def texts(small_dir):
    return column_by_id(small_dir, "documents", "text")


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, tiny_dir, tmp_path, query):
    for name in ("documents", "labels", "pages"):
        empty_table = pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES[:-1], ids=lambda query: query.__name__)
def test_preserves_rows_with_nulls_and_invalid_utf8(spark, tiny_dir, tmp_path, query):
    # The invalid UTF-8 bytes are synthetic test data.
    raw_values = pa.array(
        [None, b"", b"caf\xe9 \xff\xfe cut \xe2\x82", b"whole words."]
    )
    overrides = dict.fromkeys(("text", "html", "url"), raw_values.view(pa.string()))
    overrides["toxic"] = pa.array([None, 0, 1, 0], pa.int32())
    for name in ("documents", "labels", "pages"):
        key, *value_fields = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        columns = {
            field.name: overrides.get(field.name, pa.nulls(4, field.type))
            for field in value_fields
        }
        pq.write_table(
            pa.table({key.name: [0, 1, 7, 8], **columns}), tmp_path / f"{name}.parquet"
        )
    assert sorted(row[0] for row in query(spark, str(tmp_path)).collect()) == [
        0,
        1,
        7,
        8,
    ]


def test_exact_duplicates_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    result_df = queries.exact_copies(spark, small_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, as_tuples(expected))


def test_quality_filter_agrees_with_labels(spark, small_dir):
    results = collect_by_id(queries.line_quality(spark, small_dir))
    labels = column_by_id(small_dir, "labels", "quality")
    confusion = Counter(
        (label, results[doc_id]["kept"]) for doc_id, label in labels.items()
    )
    assert confusion[1, True] > 20 * confusion[1, False]
    assert confusion[0, False] > 10 * confusion[0, True]


def test_detects_held_out_toxic_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    results = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 3 == 1)
        for n, row in results.items()
    )
    toxic, is_prose = (
        column_by_id(data_dir, "labels", name) for name in ("toxic", "quality")
    )
    outcomes = {
        n: (toxic[n], results[n]["predicted"]) for n in toxic if results[n]["held_out"]
    }
    # Some low-quality texts are labelled toxic but contain no toxic word, so recall cannot be 100%.
    confusion = Counter(outcomes.values())
    assert (
        confusion[1, 1] > 8 * confusion[1, 0] and confusion[1, 1] > 50 * confusion[0, 1]
    )
    prose_confusion = Counter(outcome for n, outcome in outcomes.items() if is_prose[n])
    assert prose_confusion[1, 1] > 20 * (prose_confusion[1, 0] + prose_confusion[0, 1])


def test_token_digests_match_reference_tokenizer(spark, small_dir, texts):
    word_tokenizer, byte_tokenizer = (
        Tokenizer.from_file(tokenizer_file(name))
        for name in (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
    )
    expected_round_trips = []
    expected_file_rows = []
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = word_tokenizer.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), word_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected_round_trips.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
        ids = np.array(
            [*byte_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected_file_rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected_round_trips)
    assert_rows_equal(queries.token_files(spark, small_dir), expected_file_rows)


def test_archived_payloads_match_source_pages(spark, small_dir):
    payloads = {
        n: html.encode()
        for n, html in sorted(column_by_id(small_dir, "pages", "html").items())
    }
    original_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = []
    for page_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        original_id = original_ids[payload]
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest.decode(), *record_fields, 3))
    assert_rows_equal(
        queries.warc_captures(spark, small_dir).drop("target_uri"), expected
    )


def test_detects_all_license_notices(spark, small_dir, texts):
    result_df = queries.license_findings(spark, small_dir).filter("n_licenses > 0")
    expected_ids = {
        n
        for n, text in texts.items()
        if "license" in text.lower() or "rights reserved" in text.lower()
    }
    assert expected_ids and collect_by_id(result_df).keys() == expected_ids


def test_each_pipeline_stage_produces_expected_output(spark, tiny_dir):
    stage_dfs = [spark.read.parquet(f"{tiny_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], tiny_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    rejected = collect_by_id(
        queries.toxicity_scores(spark, tiny_dir).filter("predicted = 1")
    )
    assert rejected and set(non_toxic) == {
        row for row in raw if row.doc_id not in rejected
    }
    assert sorted(exact_deduped) == sorted(
        {ascii_lower(row.text): row for row in sorted(non_toxic)}.values()
    )
    components = test_jaccard.brute_force(
        [(row.doc_id, row.text) for row in exact_deduped]
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {root for _, _, root in components}
    )
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert_rows_equal(corpus_pipeline.run(spark, tiny_dir), stage_dfs[-1])
