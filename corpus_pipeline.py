"""Pipeline that turns raw documents into a tokenized training mix.

Toxic documents are filtered out first, followed by exact and near duplicates. The remaining
documents are resampled to match the source weights and tokenized. Each stage's output is
materialized to shared storage before the next stage reads it, so an executor failure only requires
recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from gustlake.llm.common.workspace import Workspace
from gustlake.llm.exact_dedup import drop_exact_duplicates
from gustlake.llm.jaccard.join import drop_near_duplicates
from gustlake.llm.mixing import mix_documents
from gustlake.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    WORD_TOKENIZER,
    toxicity_model,
)
from gustlake.llm.tokens import bpe
from gustlake.llm.tokens.pieces import tokenizer_file
from gustlake.llm.toxicity import drop_toxic
from gustlake.sources.inputs import read_table
from gustlake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (Jaccard >= 0.8), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and the SHA-256 of the decoded text."""
    encoded_df = bpe.encode_and_decode(docs, tokenizer_file(WORD_TOKENIZER))
    derived_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))
