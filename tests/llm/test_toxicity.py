import random

import pyarrow as pa
import pytest

from gustlake.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_sentence,
    table,
    with_conflicting_columns,
)

# Stems of synthetic insults used as test data.
STEMS = "grubwit", "snörk", "quazzl"


def make_toxic_text(rng, num_words, suffixes):
    insults = " ".join(rng.choice(STEMS) + rng.choice(suffixes) for _ in range(2))
    return f"{make_sentence(rng, num_words)} {insults}"


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    suffixes = "", "s", "er", "ish", "y"
    texts = [
        (
            make_toxic_text(rng, rng.randint(5, 200), suffixes)
            if n % 6 == 0
            else make_sentence(rng, rng.randint(5, 200))
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(600)]
    docs = documents(
        spark, [*enumerate(texts), (600, None), (601, "unsure"), (None, "nameless")]
    )
    edge_case_labels = [(0, 1), (600, 0), (601, None), (None, 1), (999, 1)]
    return with_conflicting_columns(docs, "toxic"), with_conflicting_columns(
        make_labels_df(spark, labels + edge_case_labels), "text"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_flags_unseen_variants_at_any_length_without_false_positives(spark, model):
    rng = random.Random(2)
    sizes = [*range(3, 103), 200_000]
    toxic = [
        make_toxic_text(rng, size, ("ing!", "ette", "oid,")).upper() for size in sizes
    ]
    clean = [*(make_sentence(rng, size) for size in sizes), *EDGE_CASE_TEXTS]
    scores = collect_by_id(
        score_toxicity(documents(spark, enumerate(toxic + clean)), model)
    )
    assert all(0 <= row["score"] <= 1 for row in scores.values())
    assert {doc_id for doc_id, row in scores.items() if row["score"] >= 0.7} == set(
        range(len(toxic))
    )


def test_model_is_independent_of_partitioning(examples, model, configure):
    configure("spark.sql.shuffle.partitions", 3)
    retrained = fit_toxicity(examples[0].repartition(5), examples[1])
    assert (retrained.ngrams.tolist(), retrained.weights.tolist()) == (
        model.ngrams.tolist(),
        model.weights.tolist(),
    )


def test_features_are_scaled_by_log_count_ratio(spark):
    docs = documents(
        spark, [(1, "zzz a"), (2, "zzz zzz b"), (3, "zzz c"), (4, "d"), (5, "e")]
    )
    labels_df = make_labels_df(spark, [(1, 1), (2, 1), (3, 1), (4, 0), (5, 0)])
    model = fit_toxicity(docs, labels_df, TrainingConfig(ngram_lengths=range(5, 6)))
    # Smoothed document frequency: (3 + 1) / (3 + 2) in toxic texts, (0 + 1) / (2 + 2) in clean ones.
    assert model.ratios.tolist() == pytest.approx([1.1631508])


@pytest.mark.parametrize(("bound", "score"), [(0, 1 / 2), (2, 1 / 4), (9, 1 / 5)])
def test_single_class_model_predicts_smoothed_prior_of_capped_sample(
    spark, bound, score
):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    model = fit_toxicity(
        docs,
        make_labels_df(spark, [(1, 0), (2, 0), (3, 0)]),
        TrainingConfig(max_examples=bound),
    )
    assert [
        row.score for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([score] * 3)


def test_model_without_ngrams_predicts_class_prior(spark):
    docs = documents(spark, [(1, None), (2, " ")])
    model = fit_toxicity(docs, make_labels_df(spark, [(1, 0), (2, 1)]))
    assert score_toxicity(docs, model).first().score == pytest.approx(0.5)


def test_drops_only_toxic_rows(spark, model):
    clean_rows = [(1, "bafi del."), (1, "bafi del."), (None, None)]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (2, "you grubwit snörk")]), "score"
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)
