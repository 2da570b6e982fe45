"""Text column expressions and projection helpers that are safe for arbitrary column names."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, translate

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names not in ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_input_columns(df: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Select the working columns and pack the input into a ``row`` struct to avoid name collisions."""
    return df.select(*working_columns, struct("*").alias("row"))


def unpack_input_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by :func:`pack_input_columns` and append the result columns.

    Result columns replace input columns with the same names.
    """
    excluded = {name.lower() for name in result_columns}
    input_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in excluded
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in input_columns),
        *result_columns,
    )
