import random
from collections import Counter
from itertools import chain, combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from gustlake.llm.common.skew import salted_join
from gustlake.llm.jaccard.components import connected_components
from gustlake.llm.jaccard.frequencies import CountedBlock, count_shingles
from gustlake.llm.jaccard.join import (
    JoinTuning,
    drop_near_duplicates,
    find_near_duplicates,
)
from gustlake.llm.jaccard.prefixes import PrefixScheme
from gustlake.llm.jaccard.shingles import SimilarityConfig
from gustlake.sources.scratch import ScratchSpace
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    make_sentence,
    table,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text, length):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    } - {()}


def find_similar_pairs(shingle_sets, threshold_pct):
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                yield left_id, right_id


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, similarity=SimilarityConfig()):
    shingle_sets = {
        doc_id: make_shingles(text, similarity.words) for doc_id, text in rows
    }
    roots = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, similarity.percent)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[make_sentence(rng, 1)], [words[i], "x"], words[i + 1 : i + 2] or ["y"]]
        )
    return " ".join(words)


def make_near_duplicate_corpus(seed):
    """Generate ``(doc_id, text)`` rows for near-duplicate detection.

    Includes edited copies above and below the similarity threshold, chains of cumulative edits,
    and texts that share passages.
    """
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "école",
        "ÉCOLE",
        "a " * 50,
        "a " * 5,
    ]
    for num_words, num_copies in (
        (120, 200),
        (118, 30),
        (66, 40),
        (20, 20),
        (9, 10),
        (270, 10),
    ):
        original = make_sentence(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + num_words // 25))
            for _ in range(num_copies)
        ]
        texts += [
            " ".join(original.split()[: rng.randint(num_words // 2, num_words)])
            for _ in range(10)
        ]
    texts.append(make_sentence(rng, 70))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passages = [make_sentence(rng, 55) for _ in range(3)]
    for _ in range(150):
        texts.append(
            " ".join(
                [
                    *rng.sample(passages, rng.randint(1, 2)),
                    make_sentence(rng, rng.randint(1, 30)),
                ]
            )
        )
    return list(zip(rng.sample(range(-500, 10**6), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("similarity", "tuning"),
    [
        (SimilarityConfig(), JoinTuning()),
        (SimilarityConfig(), JoinTuning(class_limits=(3, 30), block_weight=4000)),
        (
            SimilarityConfig(words=2, percent=90),
            JoinTuning(class_limits=(2,), block_weight=1500),
        ),
    ],
    ids=["defaults", "small blocks", "word pairs"],
)
def test_components_match_brute_force(spark, similarity, tuning):
    rows = make_near_duplicate_corpus(tuning.block_weight)
    result_df = find_near_duplicates(
        documents(spark, rows).repartition(3), similarity, tuning
    )
    assert_rows_equal(result_df, brute_force(rows, similarity))


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_corpus(7)
    shingle_sets = {doc_id: make_shingles(text, 5) for doc_id, text in rows}
    link_counts = Counter(chain.from_iterable(find_similar_pairs(shingle_sets, 80)))
    small_block_tuning = JoinTuning(class_limits=(3, 30), block_weight=8000)
    result_df = find_near_duplicates(
        documents(spark, rows), tuning=small_block_tuning, count_links=True
    )
    assert_rows_equal(
        result_df, [(*row, link_counts[row[0]]) for row in brute_force(rows)]
    )


def test_links_are_counted_per_row(spark):
    text = make_sentence(random.Random(1), 50)
    other_text = make_sentence(random.Random(2), 40)
    longer_text = f"{text} more"
    rows = [
        (1, text),
        (1, text),
        (1, longer_text),
        (1, other_text),
        (2, longer_text),
        (None, text),
        (3, None),
    ]
    result_df = find_near_duplicates(
        documents(spark, [*rows, (4, "")]), count_links=True
    )
    linked_rows = [(1, 46, 1, 3), (1, 46, 1, 3), (1, 47, 1, 3), (2, 47, 1, 3)]
    assert_rows_equal(
        result_df,
        [*linked_rows, (1, 36, 1, 0), (None, 46, None, 0), (3, 0, 3, 0), (4, 0, 4, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, []), count_links=True).collect() == []


@pytest.fixture(scope="module")
def counted(spark):
    rows = make_near_duplicate_corpus(1)
    shingle_counts = count_shingles(
        documents(spark, rows).coalesce(1), 5, 2**14
    ).toArrow()
    return rows, CountedBlock.of(pa.concat_batches(shingle_counts.to_batches()))


@pytest.mark.parametrize("class_limits", [(), (2,), (2, 2), (5, 60), (2, 3, 4)])
@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_share_a_signature_within_size_bounds(
    counted, class_limits, percent
):
    rows, block = counted
    signatures_by_id = {}
    for row in (
        PrefixScheme(SimilarityConfig(5, percent), class_limits).sign(block).to_pylist()
    ):
        signatures_by_id[row["doc_id"]] = dict(
            zip(row["signatures"], row["reaches"], strict=True)
        )
    shingle_sets = {doc_id: make_shingles(text, 5) for doc_id, text in rows}
    for left_id, right_id in find_similar_pairs(shingle_sets, percent):
        assert any(
            max_size >= len(shingle_sets[right_id])
            and signatures_by_id[right_id].get(signature, 0)
            >= len(shingle_sets[left_id])
            for signature, max_size in signatures_by_id[left_id].items()
        )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    prefix = make_sentence(rng, 300_000)
    suffix = make_sentence(rng, 50_000)
    other_suffix = make_sentence(rng, 50_000)
    texts = ["a b c d e f g h", "a b c d e f g h i", "j k l m n o p", "j k l m n o p q"]
    texts += [
        f"{prefix} {suffix}",
        f"{prefix} {other_suffix}",
        f"changed {prefix} {suffix}",
    ]
    result_rows = (
        find_near_duplicates(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result_rows] == [0, 0, 2, 3, 4, 5, 4]


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    text = make_sentence(random.Random(1), 50)
    other_text = make_sentence(random.Random(2), 50)
    expected_rows = [(1, text), (None, text), (7, None), (8, "")]
    duplicate_rows = [
        (1, text),
        (2, f"{text} more"),
        (2, other_text),
        (3, f"{other_text} more"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, expected_rows + duplicate_rows),
        "component_id",
        "size",
        "digest",
        "block",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected_rows)


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(30)]
        + [(9000, n) for n in range(1000, 1600)]
        + [(5, 5)]
    )
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with ScratchSpace(spark) as scratch:
        result_df = connected_components(
            table(spark, edges, one=pa.int64(), other=pa.int64()), scratch
        )
        assert_rows_equal(
            result_df, [(node, root) for node, root in roots.items() if node != root]
        )


def test_salted_join_preserves_rows_and_distributes_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(9000).withColumn("key", expr("if(id % 10 > 0, -1, id)"))
    joined_df = salted_join(
        skewed_df, skewed_df.select("key").distinct(), ["key"], "id"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 3000
