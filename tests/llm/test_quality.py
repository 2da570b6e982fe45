import random
import re
from collections import Counter

import pytest

from gustlake.llm.quality import RESULT_SCHEMA, QualityRules, clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_sentence,
    with_conflicting_columns,
    split_words,
)

BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
PARAGRAPH = make_sentence(random.Random(1), 60)


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(2)
    parts = "a", "b", "é#", " ", " ", "\n", "\r", "<|>"
    texts = [*EDGE_CASE_TEXTS, PARAGRAPH, make_sentence(rng, 400_000), "x" * 3_000_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(200)]
    results = collect_by_id(clean_lines(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert tuple(results[doc_id][name] for name in BASE) == compute_base_metrics(
            text
        )
        assert not (results[doc_id]["base_failed"] and results[doc_id]["kept"])


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("a heading without an end", "punctuation_lines"),
        ("BUY!! THIS!! NOW!!", "punctuation_lines"),
        ("Home | Our team | Contact.", "navigation_lines"),
        ("» Read more...", "navigation_lines"),
        ("This site uses cookies.", "boilerplate_lines"),
    ],
)
def test_removes_only_lines_that_fail_a_rule(spark, line, rule):
    [row] = clean_lines(
        documents(spark, [(1, f"{line}\n{PARAGRAPH}\n\n“Yes.”")])
    ).collect()
    failed_rules = {
        name for name in RESULT_SCHEMA.names if name.endswith("_lines") and row[name]
    }
    assert (
        failed_rules == {rule}
        and row.kept
        and row.clean_text == f"{PARAGRAPH}\n\n“Yes.”"
    )


def test_keeps_paragraph_containing_boilerplate_phrase(spark):
    text = f"Their privacy policy says that {PARAGRAPH} [1]"
    assert clean_lines(documents(spark, [(1, text)])).first().clean_text == text


def test_rejects_document_only_when_removed_text_exceeds_threshold(spark):
    sentence = "a b c d e f g h i j k."
    docs = documents(
        spark, [(1, f"{sentence}\n12345678"), (2, f"{sentence}\n123456789")]
    )
    results = collect_by_id(clean_lines(docs))
    assert [
        (row["removed_chars"], row["kept"]) for row in (results[1], results[2])
    ] == [(8, True), (9, False)]
    assert (
        clean_lines(docs, QualityRules(max_removed=50, navigation_labels=()))
        .filter("kept")
        .count()
        == 2
    )


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, PARAGRAPH)] * 2), "KEPT", "n_words"
    )
    first, second = clean_lines(docs).collect()
    assert first == second and first.kept is True and first.n_words == 60
    assert first["a.b`c"] == "extra" and first.doc_id is None
