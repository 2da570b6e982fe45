import heapq
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gustlake.llm.mixing import (
    MixSettings,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import collect_by_id, table, with_conflicting_columns

WEIGHTS = cyclic_weights((5, 2, 1))
SETTINGS = MixSettings(block_tokens=16, fewest_blocks=1, shard_blocks=50)
# In code point order, with the null source last.
DOCS_PER_SOURCE = {"B": 3, "a": 300, "b": 80, "c": 50, "é": 60, None: 40}


def make_source_docs(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = [
        source for source, count in DOCS_PER_SOURCE.items() for _ in range(count)
    ]
    rows = [(n, "w " * rng.randint(1, 60), source) for n, source in enumerate(sources)]
    return make_source_docs(
        spark, [*rows, (-1, None, "a"), (-2, " ", "b"), (-3, "w\n" * 9000, "a")]
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, WEIGHTS, SETTINGS)


def compute_expected_allocation(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        rate = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source for source in sizes if rate * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(rate * weights[source], 3 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


def test_targets_are_capped_and_excess_is_redistributed(mix):
    sources = collect_by_id(mix.sources, "source")
    weights = dict(zip(DOCS_PER_SOURCE, (5, 2, 1, 5, 2, 1), strict=True))
    sizes = {source: row["source_size"] for source, row in sources.items()}
    targets = {source: row["target"] for source, row in sources.items()}
    assert targets == pytest.approx(compute_expected_allocation(sizes, weights))
    assert {source for source in sizes if targets[source] == 3 * sizes[source]} >= {
        "B",
        "c",
    }


def test_quotas_match_sequential_sainte_lague_allocation(mix):
    sources = mix.sources.collect()
    heap = [(1 / row.target, row.source or "", row) for row in sources]
    heapq.heapify(heap)
    allocated, quotas = Counter(), Counter()
    for block_index in range(sum(row.blocks for row in sources)):
        _, name, row = heapq.heappop(heap)
        allocated[name] += 1
        quotas[block_index // 50, row.source] += 1
        if 16 * (allocated[name] + 1) <= 3 * row.source_size:
            heapq.heappush(heap, ((2 * allocated[name] + 1) / row.target, name, row))
    assert_rows_equal(
        mix.quotas.drop("first_block"), [(*key, quota) for key, quota in quotas.items()]
    )


def test_spans_fill_every_block_exactly_and_stay_within_documents(mix):
    sizes = collect_by_id(mix.documents)
    blocks = defaultdict(list)
    for span in mix.spans.collect():
        assert (
            0
            <= span.first_token
            < span.first_token + span.n_tokens
            <= sizes[span.doc_id]["size"]
        )
        blocks[span.shard, span.source, span.block] += range(
            span.block_offset, span.block_offset + span.n_tokens
        )
    assert all(sorted(offsets) == [*range(16)] for offsets in blocks.values())
    quotas = {(row.shard, row.source): row.quota for row in mix.quotas.collect()}
    assert Counter(key[:2] for key in blocks) == quotas


def test_sources_meet_targets_and_documents_are_sampled_evenly(docs, mix):
    by_source = defaultdict(list)
    for row in mix.documents.collect():
        assert 0 <= row.taken <= 3 * row.size
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == docs.count()
    for rows in by_source.values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) < 16
        epochs = [row.taken / row.size for row in rows if row.size]
        assert (
            max(epochs) - min(epochs) <= 1
            and sum(not x.is_integer() for x in epochs) <= 2
        )


def test_mix_depends_on_seed_but_not_input_partitioning(docs, mix):
    assert_rows_equal(plan_mix(docs.repartition(3), WEIGHTS, SETTINGS).spans, mix.spans)
    reseeded = plan_mix(docs, WEIGHTS, MixSettings(**vars(SETTINGS) | {"seed": 1}))
    assert collect_by_id(reseeded.documents) != collect_by_id(mix.documents)


def test_mix_is_independent_of_shuffle_partition_count(docs, mix, configure):
    configure("spark.sql.shuffle.partitions", 3)
    assert_rows_equal(plan_mix(docs, WEIGHTS, SETTINGS).spans, mix.spans)


def test_mix_documents_upsamples_or_drops_whole_rows(spark):
    rows = [
        (1, "w w", "up"),
        (1, "w w", "up"),
        (None, "w w", None),
        (2, "w w w w", "out"),
        (3, "", "void"),
    ]
    docs = with_conflicting_columns(
        make_source_docs(spark, rows), "size", "ring", "times", "col"
    )
    mixed_df = mix_documents(docs, named_weights({"up": 3, None: 1, "void": 4}))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 3, None: 1}


def test_distinct_texts_with_same_id_are_preserved(spark):
    docs = make_source_docs(
        spark, [(1, "a", "s"), (1, "b", "s"), (None, "c", "s"), (None, "d", "s")]
    )
    assert_rows_equal(mix_documents(docs, WEIGHTS), docs)


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="below 1"):
        MixSettings(block_tokens=0)
