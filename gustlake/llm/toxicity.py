"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each feature is the number of distinct words in a text that contain an n-gram, multiplied by that
n-gram's toxic-to-clean log-count ratio (Wang and Manning, "Baselines and Bigrams", ACL 2012).
N-grams match inflected and misspelt insults in any language. Counting distinct words prevents one
repeated word from dominating, and normalising by the square root of their count prevents spurious
matches from accumulating in long texts. A long text gets the maximum score of its passages, so
toxic content is not diluted by length.

Spark counts the n-grams in the labelled sample. Only the most informative ones are collected to the
driver for fitting, at one byte per feature per example. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, make_valid_utf8, when, xxhash64

from gustlake.llm.common.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)
from gustlake.llm.common.columns import text_or_empty
from gustlake.llm.common.tasks import (
    Batches,
    add_columns,
    map_batches,
    shuffle_partitions,
    slice_batches,
)
from gustlake.llm.common.words import TokenizedTexts, split_words
from gustlake.llm.common.workspace import Workspace

# Punctuation stripped from both ends of each word.
STRIP_PUNCTUATION = string.punctuation + "¡¿«»‘’“”…"
# Each word yields about twenty n-grams, so counting uses smaller batch slices.
NGRAM_SLICE_BYTES = 2**19
PREFILTER_BITS = 20
# Every task's top n-grams are merged on one node. The sample is bounded, so a few tasks suffice.
RANKING_TASKS = 8
# Feature counts are clipped to this value in both training and scoring.
MAX_NGRAM_COUNT = 255
# Length normalisation pivot: the scale is 1 at this many distinct words, modestly higher below it.
PIVOT_WORDS = 100
PASSAGE_WORDS = 500
# Maximum change in an example's log odds per optimisation step.
MAX_STEP_SIZE = 2.0

NGRAM_COUNT_SCHEMA = pa.schema(
    [("ngram", pa.int64()), ("toxic", pa.int64()), ("clean", pa.int64())]
)
EXAMPLE_SCHEMA = pa.schema(
    [("toxic", pa.bool_()), ("scale", pa.float64()), ("counts", pa.binary())]
)
SCORE_SCHEMA = pa.schema([("score", pa.float64())])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the toxicity classifier.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and the
    ``max_features`` most informative n-grams. ``smoothing`` is the additive smoothing for the
    log-count ratio. ``l1`` and ``l2`` are regularisation strengths relative to the summed log loss.
    ``balance`` controls class weighting: 1 weights both classes equally, and 0 weights all examples
    equally. ``l1`` is scaled by the square root of the number of examples, because spurious
    correlations grow at that rate.
    """

    ngram_lengths: range = range(3, 9)
    max_examples: int = 20_000
    max_features: int = 2048
    smoothing: float = 1.0
    balance: float = 0.5
    l1: float = 0.04
    l2: float = 0.2
    sweeps: int = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: n-gram hashes in ascending order, with their log-count ratios and weights."""

    ngram_lengths: range
    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        passages, first_passage_indices = _split_passages(words.ids)
        sparse = _SparseFeatures.of(
            TokenizedTexts(passages, words.vocabulary), self.ngrams, self.ngram_lengths
        )
        contributions = sparse.counts * (self.ratios * self.weights)[sparse.features]
        margins = sparse.scales * np.bincount(
            sparse.texts, contributions, len(passages)
        )
        return _sigmoid(self.bias + np.maximum.reduceat(margins, first_passage_indices))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on documents joined to labels by ``doc_id`` (``toxic``: 1 = toxic, 0 = clean).

    Rows with a null id or label are ignored, and examples are deduplicated by text and label.
    If either class is missing, the model always predicts the smoothed fraction of toxic examples,
    which is 0.5 when there are no examples.
    """
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.store(
            _sample_labelled_docs(docs, labels, config.max_examples)
        )
        class_counts = dict(examples.groupBy("toxic").count().collect())
        n_toxic = class_counts.get(True, 0)
        n_clean = class_counts.get(False, 0)
        if not (n_toxic and n_clean):
            empty = np.empty(0)
            odds = (n_toxic + 1) / (n_clean + 1)
            return ToxicityModel(
                config.ngram_lengths, np.empty(0, np.uint64), empty, empty, np.log(odds)
            )
        ngrams, ratios = _select_ngram_features(examples, n_toxic, n_clean, config)
        featurize = partial(
            _extract_features, ngrams=ngrams, lengths=config.ngram_lengths
        )
        train_table = map_batches(examples, featurize, EXAMPLE_SCHEMA).toArrow()
    # Sort so that floating-point sums, and therefore the weights, do not depend on partitioning.
    train_table = train_table.sort_by(
        [(name, "ascending") for name in EXAMPLE_SCHEMA.names]
    )
    counts = RaggedArray.of_bytes(train_table["counts"].combine_chunks()).values
    is_toxic = train_table["toxic"].to_numpy()
    scales = train_table["scale"].to_numpy()
    counts_by_feature = np.ascontiguousarray(
        counts.reshape(len(train_table), len(ngrams)).T
    )
    weights, bias = _fit_weights(counts_by_feature, ratios, scales, is_toxic, config)
    active = weights > 0
    return ToxicityModel(
        config.ngram_lengths, ngrams[active], ratios[active], weights[active], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the text is toxic.

    Scores depend only on the text, so identical texts score the same. Null and empty texts get the
    bias-only score.
    """
    return add_columns(
        docs, "text", lambda texts: [model.probabilities(texts)], SCORE_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    temp_col = max(docs.columns, key=len) + "_"
    scored = score_toxicity(docs.withColumnRenamed("score", temp_col), model)
    return scored.filter(col("score") < threshold).drop("score").toDF(*docs.columns)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _split_passages(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words.

    Return the passages and the index of each text's first passage.
    """
    counts = np.maximum(-(-texts.lengths // PASSAGE_WORDS), 1)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    passage_idx = concat_ranges(0, counts)
    starts = (
        texts.offsets[text_idx]
        + passage_idx * texts.lengths[text_idx] // counts[text_idx]
    )
    return (
        RaggedArray(texts.values, np.append(starts, texts.offsets[-1])),
        lengths_to_offsets(counts)[:-1],
    )


def _ngram_hashes(
    vocabulary: pa.Array, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the n-gram hashes of the space-padded words and their word ids."""
    words = pc.utf8_lower(pc.utf8_trim(vocabulary.view(pa.string()), STRIP_PUNCTUATION))
    padded = pc.binary_join_element_wise("", words, "", " ")
    utf32_bytes = (
        RaggedArray.of_bytes(padded).values.tobytes().decode().encode("utf-32-le")
    )
    char_lengths = pc.utf8_length(padded).to_numpy()
    code_points = RaggedArray(
        np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(char_lengths)
    )
    word_ids = code_points.owners
    remaining_chars = code_points.offsets[word_ids + 1] - np.arange(len(word_ids))
    starts = np.arange(len(word_ids))
    hashes = np.zeros(len(word_ids), np.uint64)
    for length in range(1, lengths.stop):
        in_bounds = remaining_chars[starts] >= length
        starts = starts[in_bounds]
        hashes = mix64(hashes[in_bounds] ^ code_points.values[starts + length - 1])
        if length in lengths:
            yield hashes, word_ids[starts]


def _group_by_word(
    ngram_ids: np.ndarray, word_ids: np.ndarray, vocabulary: pa.Array
) -> RaggedArray:
    order = np.argsort(word_ids, kind="stable")
    return RaggedArray.of_owned(ngram_ids[order], word_ids[order], len(vocabulary))


class _SparseFeatures(NamedTuple):
    """Text-by-feature counts in coordinate (COO) format, with per-text length scaling factors."""

    texts: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedTexts, ngrams: np.ndarray, lengths: range
    ) -> _SparseFeatures:
        distinct_words = words.ids.distinct()
        text_ngrams = distinct_words.expand(
            _lookup_ngrams(words.vocabulary, ngrams, lengths)
        )
        pairs = np.sort(text_ngrams.owners.astype(np.int64) << 32 | text_ngrams.values)
        runs = run_offsets(pairs)
        pairs = pairs[runs[:-1]]
        counts = np.minimum(np.diff(runs), MAX_NGRAM_COUNT)
        scales = np.sqrt(2 * PIVOT_WORDS / (distinct_words.lengths + PIVOT_WORDS))
        return cls(pairs >> 32, pairs.astype(np.int32), counts, scales)


def _lookup_ngrams(
    vocabulary: pa.Array, ngrams: np.ndarray, lengths: range
) -> RaggedArray:
    """For each word, return the indices into ``ngrams`` of the n-grams it contains."""
    shift = np.uint64(64 - PREFILTER_BITS)
    prefilter = np.zeros(2**PREFILTER_BITS, bool)
    prefilter[ngrams >> shift] = True
    ngram_ids, word_ids = [], []
    for hashes, source_word_ids in _ngram_hashes(vocabulary, lengths):
        candidates = np.flatnonzero(prefilter[hashes >> shift])
        positions = np.minimum(
            np.searchsorted(ngrams, hashes[candidates]), len(ngrams) - 1
        )
        is_match = ngrams[positions] == hashes[candidates]
        ngram_ids.append(positions[is_match])
        word_ids.append(source_word_ids[candidates[is_match]])
    return _group_by_word(
        np.concatenate(ngram_ids), np.concatenate(word_ids), vocabulary
    ).distinct()


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample training examples, limiting labels before the text join to bound the broadcast."""
    valid_labels = labels.filter("toxic IS NOT NULL").select(
        "doc_id", col("toxic").cast("boolean")
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id", "toxic").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = texts.select(make_valid_utf8("text").alias("text"), "toxic").distinct()
    return examples.repartition(shuffle_partitions(docs.sparkSession), "text")


def _count_ngrams(batches: Batches, lengths: range) -> Batches:
    for batch in slice_batches(batches, "text", NGRAM_SLICE_BYTES):
        words = split_words(batch["text"])
        hashes, word_ids = map(
            np.concatenate, zip(*_ngram_hashes(words.vocabulary, lengths), strict=True)
        )
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        word_ngrams = _group_by_word(
            encoded.indices.to_numpy(), word_ids, words.vocabulary
        )
        text_ngrams = words.ids.distinct().expand(word_ngrams).distinct()
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ngrams.owners]
        counts = [
            np.bincount(
                text_ngrams.values[class_mask], minlength=len(encoded.dictionary)
            )
            for class_mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([encoded.dictionary, *counts], schema=NGRAM_COUNT_SCHEMA)


def _label_log_likelihood(toxic: Column, clean: Column) -> Column:
    def xlogx(count: Column) -> Column:
        return when(count > 0, count * log(count)).otherwise(0.0)

    return xlogx(toxic) + xlogx(clean) - xlogx(toxic + clean)


def _select_ngram_features(
    examples: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams with the highest information gain and their log-count ratios."""
    counts = map_batches(
        examples,
        partial(_count_ngrams, lengths=config.ngram_lengths),
        NGRAM_COUNT_SCHEMA,
    )
    totals = counts.groupBy("ngram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    information_score = _label_log_likelihood(toxic, clean) + _label_log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    toxic_rate = (toxic + config.smoothing) / (n_toxic + 2 * config.smoothing)
    clean_rate = (clean + config.smoothing) / (n_clean + 2 * config.smoothing)
    ranked = totals.coalesce(RANKING_TASKS).orderBy(information_score.desc(), "ngram")
    top_ngrams = ranked.limit(config.max_features)
    selected = top_ngrams.select(
        "ngram", log(toxic_rate / clean_rate).alias("ratio")
    ).toArrow()
    ngrams = selected["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], selected["ratio"].to_numpy()[order]


def _extract_features(batches: Batches, ngrams: np.ndarray, lengths: range) -> Batches:
    for batch in slice_batches(batches, "text", NGRAM_SLICE_BYTES):
        sparse = _SparseFeatures.of(split_words(batch["text"]), ngrams, lengths)
        dense = np.zeros((len(batch), len(ngrams)), np.uint8)
        dense[sparse.texts, sparse.features] = sparse.counts
        rows = [row.tobytes() for row in dense]
        yield pa.record_batch(
            [batch["toxic"], sparse.scales, rows], schema=EXAMPLE_SCHEMA
        )


def _fit_weights(
    counts: np.ndarray,
    ratios: np.ndarray,
    scales: np.ndarray,
    is_toxic: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression by coordinate descent with damped Newton steps.

    ``counts`` has one row per feature. Weights are non-negative, so a feature can only contribute
    in the direction of its log-count ratio. Zero-weight features are rechecked every tenth sweep.
    """
    odds = is_toxic.sum() / (~is_toxic).sum()
    sample_weights = np.where(is_toxic, odds**-config.balance, 1.0)
    weights = np.zeros(len(ratios))
    bias = float(np.log(odds))
    margins = np.full(len(is_toxic), bias)

    def newton_step(
        rows: np.ndarray, values: np.ndarray, penalty_gradient: float
    ) -> float:
        probs = _sigmoid(margins[rows])
        weighted_values = sample_weights[rows] * values
        gradient = (weighted_values * (probs - is_toxic[rows])).sum() + penalty_gradient
        hessian = (weighted_values * values * probs * (1 - probs)).sum() + config.l2
        max_step = MAX_STEP_SIZE / np.abs(values).max()
        return float(max(min(-gradient / hessian, max_step), -max_step))

    l1 = config.l1 * np.sqrt(len(is_toxic))
    feature_scores = np.abs(ratios) * [np.count_nonzero(row) for row in counts]
    feature_order = np.argsort(-feature_scores, kind="stable")[
        : np.count_nonzero(feature_scores)
    ]
    for sweep in range(config.sweeps):
        for feature in feature_order[(weights[feature_order] > 0) | (sweep % 10 == 0)]:
            rows, weight = np.flatnonzero(counts[feature] > 0), weights[feature]
            values = ratios[feature] * scales[rows] * counts[feature, rows]
            step = max(newton_step(rows, values, l1 + config.l2 * weight), -weight)
            weights[feature] += step
            margins[rows] += step * values
        step = newton_step(np.arange(len(margins)), np.ones(len(margins)), 0.0)
        bias += step
        margins += step
    return weights, bias
