"""Choosing one version among the rows of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Per key, the whole row that is highest in ``order`` (nulls lowest), and the named totals.

    As an aggregate this thins out a much-repeated key before the shuffle. A total takes the place
    of an input column of its name.
    """
    others = [name for name in rows.columns if name not in keys and name not in totals]
    latest = max_by(struct(*others), struct(*order)).alias("latest")
    return (
        rows.groupBy(*keys)
        .agg(latest, *(total.alias(name) for name, total in totals.items()))
        .select(*keys, "latest.*", *totals)
    )
