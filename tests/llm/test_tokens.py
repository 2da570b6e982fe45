import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gustlake.llm.tokens import bpe, pieces
from gustlake.llm.tokens.flat_files import read_token_files, write_token_files
from gustlake.llm.tokens.merges import MergeTable
from gustlake.llm.tokens.pieces import tokenizer_file
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_sentence,
    table,
    with_conflicting_columns,
)

WORD_BPE = tokenizer_file("word_bpe_49k.json")
BYTE_BPE = tokenizer_file("byte_bpe_50k.json")


def make_edge_case_texts():
    rng = random.Random(1)
    parts = [
        *"aeZ1'.,?×é🙂Σ́ \n\t\r\x0b\x1c\x85\xa0 　",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(2000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        make_sentence(rng, 50_000),
        "".join(rng.choices("ant", k=100_000)),
    ]


def colliding_hashes(words):
    return np.array([len(word) % 3 for word in words.to_pylist()], np.uint64)


def changed(tmp_path, path, mutate):
    config = json.loads(Path(path).read_text())
    mutate(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))
    return str(tmp_path / "changed.json")


def assert_matches_reference_tokenizer(spark, path, texts):
    tokenizer = Tokenizer.from_file(path)
    results = collect_by_id(
        bpe.encode_and_decode(documents(spark, enumerate(texts)).coalesce(2), path)
    )
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert results[doc_id]["token_ids"] == ids, repr(text)
        assert results[doc_id]["decoded"] == tokenizer.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE], ids=["word ends", "bytes"])
def test_encode_and_decode_match_reference_tokenizer(spark, path):
    assert_matches_reference_tokenizer(spark, path, make_edge_case_texts())


def test_prefix_space_tokenizer_receives_unsplit_texts(spark, tmp_path):
    path = changed(
        tmp_path,
        BYTE_BPE,
        lambda config: config["pre_tokenizer"].update(add_prefix_space=True),
    )
    assert_matches_reference_tokenizer(spark, path, ["one\ntwo three", "\nx", "y"])


@pytest.mark.parametrize("hash_words", [pieces.hash_words, colliding_hashes])
def test_token_ids_are_unaffected_by_full_cache_or_hash_collisions(
    monkeypatch, hash_words
):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 20_000)
    monkeypatch.setattr(pieces, "hash_words", hash_words)
    config = json.loads(Path(BYTE_BPE).read_text())
    rng = random.Random(1)
    encoder = pieces.PieceEncoder(
        config, lambda texts: [[*text.encode()] for text in texts]
    )
    for text in (make_sentence(rng, 100) for _ in range(40)):
        assert encoder.encode(pa.array([text]))[0].tolist() == [*text.encode()]


def test_byte_level_round_trip_with_separate_decode_pass(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = with_conflicting_columns(
        documents(spark, rows).coalesce(1), "token_ids", "decoded"
    )
    decoded_df = bpe.decode(bpe.encode(docs, BYTE_BPE), BYTE_BPE)
    assert_rows_equal(
        decoded_df.select("row", "decoded"), [("extra", text or "") for _, text in rows]
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    truncated_ids = tokenizer.encode("漢").ids[:1]
    rows = [(1, [64, None, -5, 10**6, 65]), (2, None), (3, truncated_ids)]
    ids_df = table(
        spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int32())
    ).coalesce(1)
    assert_rows_equal(
        bpe.decode(ids_df, BYTE_BPE).drop("token_ids"), [(1, "ab"), (2, ""), (3, "�")]
    )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    path = changed(
        tmp_path, WORD_BPE, lambda config: config["model"].update(byte_fallback=True)
    )
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(documents(spark, []), path)


@given(st.lists(st.integers(0, 1), max_size=40))
def test_heap_merge_matches_scan_merge(symbols):
    pairs = [(2, 1), (0, 0), (1, 0), (2, 2), (0, 1), (4, 4)]
    merges = MergeTable(
        {pair: rank for rank, pair in enumerate(pairs)}, [3, 2, 4, 5, 6, 7]
    )
    assert merges.heap(symbols) == merges.scan(symbols)


@pytest.mark.parametrize(("end_id", "width"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_documents_in_order(spark, tmp_path, end_id, width):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    output_dir = tmp_path / "a corpus [é]"
    rows = [(None, "no id"), (-7, "b"), (-7, "b"), (-7, "c")]
    rows += [
        (3**n if n < 39 else 2**62 + n, text)
        for n, text in enumerate(make_edge_case_texts())
    ]
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    docs = with_conflicting_columns(
        documents(spark, random.Random(1).sample(rows, len(rows))), "base"
    )

    shards = (
        write_token_files(docs, str(output_dir), BYTE_BPE, end_id)
        .orderBy("number")
        .collect()
    )

    memmaps = [
        np.memmap(output_dir / f"{shard.shard}.tokens", width, "r") for shard in shards
    ]
    assert len(shards) > 1 and np.array_equal(
        np.concatenate(memmaps), np.concatenate(ids)
    )
    starts = np.cumsum([0, *map(len, ids)])[:-1].tolist()
    offsets = [
        row.base + np.fromfile(output_dir / f"{row.shard}.offsets", "<u8")[:-1]
        for row in shards
    ]
    assert np.concatenate(offsets).tolist() == starts
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"left by a lost executor")
    expected = [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), start, token_ids in zip(rows, starts, ids, strict=True)
    ]
    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)


def test_rejects_reading_incomplete_output_and_overwriting_complete_output(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="did not finish"):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path), BYTE_BPE, 2)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), BYTE_BPE, 2)
