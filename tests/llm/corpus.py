"""Helpers for building small corpora. All texts are synthetic test data."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS\n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße ﬁn é ́x",
    "no break  wide　 space   line \x85next \x1c\x1f sep\x00null",
    "漢字 かな 🙂👍🏽 it's I'LL 12345 a--b ...",
    "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|> </w>",
    "tabs\t\tand\n\n\nlines \n x\r\ny   z  ",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def make_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a sentence of random synthetic words."""
    syllables = "ba del fi gon ha ké lu mor ni pa ru sa te vo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words) + "."


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, some that collide with operator internals, and one that needs quoting."""
    conflicting_names = (
        *names,
        "row",
        "salt",
        "salts",
        "place",
        "count",
        "identity",
        "column_0",
        "a.b`c",
    )
    return df.withColumns({name: lit("extra") for name in conflicting_names})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
