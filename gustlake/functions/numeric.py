"""Numeric functions that return null instead of raising an error on invalid values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    greatest,
    least,
    lit,
    nanvl,
    translate,
    when,
)

# Casting also accepts '72F', '1d', '0x1p3', 'NaN' and 'Inf'. Each contains one of these letters.
NON_DECIMAL_CHARS = "dDfFxXnN"
MIN_SPAN = 1e-9
MIN_BASELINE = 1e-6
SCORE_DECIMALS = 9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for any other input."""
    return translate(text, NON_DECIMAL_CHARS, "?" * len(NON_DECIMAL_CHARS)).try_cast(
        "double"
    )


def unit_scale(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale the value and clamp it to [0, 1]. Return 0 if the result is undefined."""
    span = high - low
    scaled = when(F.abs(span) >= MIN_SPAN, (value - low) / span)
    zero = lit(0.0)
    return least(greatest(nanvl(scaled, zero), zero), lit(1.0))


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percent change from the baseline, or null if the baseline is near zero."""
    return when(F.abs(baseline) >= MIN_BASELINE, 100.0 * (value - baseline) / baseline)


def round_score(score: Column) -> Column:
    """Round a mean score to remove floating-point noise caused by Spark's summation order."""
    return F.round(score, SCORE_DECIMALS)


def bin_label(value: Column, edges: Sequence[float]) -> Column:
    """Return the value's bin label, e.g. '<20', '20-40' or '80+'. Lower edges are inclusive."""
    if not edges or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"bin limits must ascend, got {list(edges)}")
    label = when(value < edges[0], f"<{edges[0]}")
    for low, high in pairwise(edges):
        label = label.when(value < high, f"{low}-{high}")
    return label.when(value >= edges[-1], f"{edges[-1]}+")


def bitset_agg(bit_index: Column) -> Column:
    """Aggregate integers from 0 to 63, such as days of a month, into a bitset.

    Counting the set bits gives an exact distinct count with partial aggregation before the
    shuffle, whereas ``count_distinct`` shuffles every distinct value.
    """
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
