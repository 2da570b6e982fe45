import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from gustlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    with_conflicting_columns,
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    for doc_ids in groups.values():
        keep_id = max(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, keep_id, len(doc_ids), doc_id == keep_id) for doc_id in doc_ids
        )


def colliding_digest(text):
    return (length(text) % 3).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_duplicate_groups_match_brute_force_for_any_digest(spark, digest):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "école",
        "ÉCOLE",
        "one ",
        "ONE",
        "x" * 2_000_000,
        "X" * 2_000_000,
    ]
    texts += [rng.choice(["Busy text", "BUSY TEXT"]) for _ in range(600)]
    texts += [f"text {rng.randrange(500)}" for _ in range(1200)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "alone"),
        (None, "alike"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows).repartition(5), digest=digest
    )
    assert_rows_equal(result_df.drop("digest"), brute_force(rows))


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "a"),
        (3, ""),
        (4, None),
        (None, "b"),
        (None, "a"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "digest", "keep_id", "kept", "content"
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "digest"),
        [(2, "A", "extra"), (4, None, "extra"), (None, "b", "extra")],
    )
