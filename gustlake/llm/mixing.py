"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

1. Each source gets a token target: its weighted share of the budget, capped at a maximum number of
   passes over its tokens. The excess from capped sources is redistributed to the others by weight.
2. Each block is a seat in the apportionment. A source's block ``n`` has the quotient
   ``target / (2n + 1)``, and blocks fill consecutive shards in descending quotient order. Every
   shard thus has integer quotas, and every prefix of the shards is itself a Sainte-Laguë
   apportionment.
3. Each source's documents form a circular sequence in seeded random order. Its quotas consume
   consecutive blocks from a seeded offset, so no token is repeated until all have been used, and at
   most two documents per source are partially sampled.

Tokens are words unless the caller provides another measure. Only DataFrame functions are used;
texts are read once and never shuffled. Windows that span all sources hold one row per source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from gustlake.llm.common.columns import (
    pack_input_columns,
    unpack_input_columns,
    text_or_empty,
    word_count,
)
from gustlake.llm.common.tasks import shuffle_partitions
from gustlake.llm.common.workspace import Workspace
from gustlake.operators.ranking import top_n_per_group
from gustlake.sources.scratch import materialize

STRATA_PER_TASK = 16
BLOCKS_PER_RUN = 4096

# Maps the ``source`` column of a DataFrame with one row per source to a weight column.
Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name; the key ``None`` applies to rows with a null source."""

    def get_weight(source: Column) -> Column:
        pairs = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        weight_map = create_map(*(lit(item) for pair in pairs for item in pair))
        mapped_weight = try_element_at(weight_map.cast("map<string, double>"), source)
        null_source_weight = when(source.isNull(), lit(weights.get(None)))
        return coalesce(mapped_weight, null_source_weight, lit(default))

    return get_weight


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(
            lit([float(weight) for weight in pattern]), source_index % len(pattern)
        )

    return get_weight


@dataclass(frozen=True)
class MixSettings:
    """Mixing configuration. ``budget`` is the size of the mix as a multiple of the corpus size.

    Blocks hold ``block_tokens`` tokens. They are made smaller if the mix would otherwise have fewer
    than ``fewest_blocks`` blocks and be too coarse to match its weights.
    """

    budget: float = 1.0
    max_passes: int = 3
    block_tokens: int = 2048
    fewest_blocks: int = 65_536
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (
            self.max_passes,
            self.block_tokens,
            self.fewest_blocks,
            self.shard_blocks,
        )
        if self.budget < 0 or min(counts) < 1:
            raise ValueError(
                f"the budget must not be negative, nor any count below 1: {self}"
            )


@dataclass(frozen=True)
class Mix:
    """The DataFrames that describe a planned mix.

    ``sources``: ``source``, ``source_size``, ``weight``, ``target`` and ``blocks``.
    ``quotas``: the block ``quota`` per ``shard`` and ``source``, starting at ``first_block``.
    ``documents``: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and
    the document fingerprint ``identity``.
    ``spans``: the token ranges to write to each ``shard``. Each row places ``n_tokens`` tokens of
    ``doc_id``, starting from ``first_token``, at ``block_offset`` in a ``block`` of its ``source``.
    """

    block_tokens: int
    sources: DataFrame
    quotas: DataFrame
    documents: DataFrame
    spans: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> Mix:
    """Apportion the mix and select its blocks, deterministically for a given input and seed.

    Each source's sampled token count is within one block of its target, and no document is sampled
    more than ``max_passes`` times. Rows with a null source form a separate source. Empty documents
    and sources without a positive weight contribute nothing. Rows are deduplicated by id, source
    and text, even when the id is null.
    """
    with Workspace(docs.sparkSession) as scratch:
        token_count = (
            word_count(text_or_empty()) if size is None else greatest(size, lit(0))
        )
        row_sizes = docs.select(
            "doc_id",
            _source_join_key(),
            _row_fingerprint(),
            token_count.cast("bigint").alias("size"),
        )
        doc_sizes = scratch.store(row_sizes.distinct())
        source_sizes = scratch.store(
            doc_sizes.groupBy("ring").agg(F.sum("size").alias("source_size"))
        )
        token_budget = settings.budget * (
            source_sizes.agg(F.sum("source_size")).first()[0] or 0
        )
        block_size = int(
            max(1, min(settings.block_tokens, token_budget // settings.fewest_blocks))
        )

        targets = _with_targets(source_sizes, weights, token_budget, settings)
        sources = materialize(_apportion_blocks(targets, block_size, settings))
        quotas = materialize(_shard_quotas(sources, block_size, settings.shard_blocks))
        doc_offsets = materialize(
            _with_token_offsets(doc_sizes, sources, settings.seed)
        )
    spans = _split_into_spans(doc_offsets, quotas, block_size, settings.max_passes)

    sampled_tokens = F.sum("n_tokens").alias("taken")
    doc_cols = ["doc_id", "ring", "identity", "size", "source_size", "target"]
    zero_counts = doc_offsets.select(*doc_cols, lit(0).alias("n_tokens"))
    documents = (
        spans.select(zero_counts.columns)
        .unionByName(zero_counts)
        .groupBy(doc_cols)
        .agg(sampled_tokens)
    )
    source = col("ring.source").alias("source")
    return Mix(
        block_size,
        sources.select(source, "source_size", "weight", "target", "blocks"),
        quotas.select("shard", source, "first_block", "quota"),
        documents.select(
            "doc_id", source, "size", "source_size", "target", "taken", "identity"
        ),
        spans.select(
            "shard",
            source,
            "block",
            "block_offset",
            "doc_id",
            "first_token",
            "n_tokens",
        ),
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Return the mix as unmodified input rows, each repeated as often as :func:`plan_mix` samples it.

    The repeat count of a partially sampled document is rounded to the nearest integer.
    """
    documents = plan_mix(docs, weights, settings, size).documents
    repeat_count = expr("(2 * taken + size) DIV (2 * size)").alias("times")
    sampled_docs = documents.filter("size > 0 AND 2 * taken >= size").select(
        "identity", repeat_count
    )
    packed_docs = pack_input_columns(docs, _row_fingerprint())
    matched = top_n_per_group(packed_docs, ["identity"], [col("row.text")], 1).join(
        sampled_docs, "identity"
    )
    return unpack_input_columns(
        matched.select("row", explode(sequence(lit(1), "times")))
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("ring")


def _row_fingerprint() -> Column:
    fields = struct("doc_id", "source", xxhash64(text_or_empty()).alias("text"))
    return unhex(md5(to_json(fields))).alias("identity")


def _with_targets(
    source_sizes: DataFrame,
    weights: Weights,
    token_budget: float,
    settings: MixSettings,
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps (non-iterative water-filling).

    Sources hit their caps in order of ``cap / weight``. Capping a prefix of them and distributing
    the remaining budget gives a rate per unit of weight. This rate increases while the next source
    also needs capping and decreases afterwards, so the correct rate is the maximum over all prefixes.
    """
    weight = greatest(weights(col("ring.source")).cast("double"), lit(0.0))
    cap = when(col("weight") > 0, settings.max_passes * col("source_size")).otherwise(
        0.0
    )
    weighted = source_sizes.withColumn("weight", weight).withColumn("cap", cap)
    order_by = [try_divide("cap", "weight"), "ring"]
    capped_tokens = _exclusive_cumsum("cap", [], order_by)
    remaining_weight = F.sum("weight").over(Window.partitionBy()) - _exclusive_cumsum(
        "weight", [], order_by
    )
    rates = weighted.withColumn(
        "rate", try_divide(token_budget - capped_tokens, remaining_weight)
    )
    rate = coalesce(F.max("rate").over(Window.partitionBy()), lit(0.0))
    return rates.withColumn("target", least("cap", rate * col("weight"))).drop(
        "cap", "rate"
    )


def _apportion_blocks(
    sources: DataFrame, block_size: int, settings: MixSettings
) -> DataFrame:
    """Round each target to the nearest whole block, capped at what the source can fill."""
    target_blocks = floor(col("target") / block_size + 0.5)
    max_blocks = expr(f"{settings.max_passes} * source_size DIV {block_size}")
    return sources.withColumn("blocks", least(target_blocks, max_blocks))


def _num_strata(df: DataFrame) -> int:
    return STRATA_PER_TASK * shuffle_partitions(df.sparkSession)


def _exclusive_cumsum(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _shard_quotas(
    sources: DataFrame, block_size: int, blocks_per_shard: int
) -> DataFrame:
    """Compute per-shard quotas by ranking all blocks in descending quotient order.

    The ranking is partitioned by stratum so that no single task has to rank every block.
    """
    last_block = col("blocks") - 1
    runs = sources.filter("blocks > 0").withColumn(
        "run", explode(sequence(lit(0), last_block, lit(BLOCKS_PER_RUN)))
    )
    blocks = runs.repartition(
        shuffle_partitions(sources.sparkSession), "ring", "run"
    ).withColumn(
        "seat",
        explode(sequence("run", least(col("run") + BLOCKS_PER_RUN - 1, last_block))),
    )
    inverse_quotient = (2 * col("seat") + 1) / col("target")
    quotients = blocks.select(
        "ring",
        "seat",
        inverse_quotient.alias("inverse_quotient"),
        floor(inverse_quotient * (block_size / 2 * _num_strata(sources))).alias(
            "stratum"
        ),
    )
    stratum_sizes = quotients.groupBy("stratum").count()
    stratum_offsets = stratum_sizes.select(
        "stratum", _exclusive_cumsum("count", [], ["stratum"]).alias("base")
    )
    local_rank = row_number().over(
        Window.partitionBy("stratum").orderBy("inverse_quotient", "ring")
    )
    ranked = quotients.join(stratum_offsets, "stratum").withColumn(
        "rank", col("base") + local_rank - 1
    )
    return ranked.groupBy(
        expr(f"rank DIV {blocks_per_shard}").alias("shard"), "ring"
    ).agg(F.min("seat").alias("first_block"), count("*").alias("quota"))


def _with_token_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add ``start``, the offset of a document's first token from its source's first block."""
    sort_key = xxhash64(lit(seed), "identity")
    stratum = shiftright(sort_key, 64 - _num_strata(doc_sizes).bit_length())
    stratified_docs = doc_sizes.withColumns({"lot": sort_key, "stratum": stratum})
    stratum_sizes = stratified_docs.groupBy("ring", "stratum").agg(
        F.sum("size").alias("tokens")
    )
    stratum_offsets = stratum_sizes.withColumn(
        "base", _exclusive_cumsum("tokens", ["ring"], ["stratum"])
    ).join(sources, "ring")
    position = col("base") + _exclusive_cumsum(
        "size", ["ring", "stratum"], ["lot", "identity", "size"]
    )
    cycle_length = greatest("source_size", lit(1))
    start_offset = pmod(xxhash64(lit(seed), "ring"), cycle_length)
    return stratified_docs.join(stratum_offsets, ["ring", "stratum"]).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        "blocks",
        pmod(position - start_offset, cycle_length).alias("start"),
    )


def _split_into_spans(
    doc_offsets: DataFrame, quotas: DataFrame, block_size: int, max_passes: int
) -> DataFrame:
    """Split each pass over a document at block boundaries, keeping only blocks covered by a quota.

    Pass -1 is the tail of the document in which the source's first block begins.
    """
    passes = doc_offsets.filter("size > 0").withColumn(
        "pass", explode(lit([*range(-1, max_passes)]))
    )
    begin = col("start") + col("pass") * col("source_size")
    end = least(begin + col("size"), col("blocks") * block_size)
    token_ranges = passes.withColumns({"begin": begin, "end": end}).filter(
        "end > greatest(begin, 0)"
    )
    overlapping_blocks = expr(
        f"sequence(greatest(begin, 0) DIV {block_size}, (end - 1) DIV {block_size})"
    )
    spans = token_ranges.withColumn("block", explode(overlapping_blocks))

    quota_blocks = sequence("first_block", col("first_block") + col("quota") - 1)
    shard_assignments = quotas.select(
        "shard", "ring", explode(quota_blocks).alias("block")
    )
    block_start = col("block") * block_size
    span_start = greatest("begin", block_start)
    return spans.join(shard_assignments, ["ring", "block"]).withColumns(
        {
            "block_offset": span_start - block_start,
            "first_token": span_start - col("begin"),
            "n_tokens": least("end", block_start + block_size) - span_start,
        }
    )
