"""Iterative per-group aggregation that runs until every group converges."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from gustlake.operators.joins import join_lookup, estimate_row_bytes
from gustlake.sources.scratch import ScratchSpace, materialize

MIN_SHRINK_FACTOR = 8


def iterate_until_converged(
    df: DataFrame,
    state: DataFrame,
    keys: Sequence[str],
    update_state: Callable[[DataFrame], DataFrame],
    is_open: Column,
) -> DataFrame:
    """Iterate until all groups converge and return the final state of each.

    ``state`` has one row per group, and a group is active while ``is_open`` is true.
    ``update_state`` receives the active groups' rows joined to their state and aggregates them
    into the next state, so no group has to fit in one task. Once most groups have converged, the
    remaining groups' rows are materialized and later iterations read only those.
    """
    converged_states, baseline_bytes = [], None
    with ScratchSpace(df.sparkSession) as scratch:
        while True:
            state = scratch.store(state)
            converged_states.append(state.filter(~is_open))
            size = estimate_row_bytes(state)
            total_bytes, active_bytes = state.agg(
                F.sum(size), F.sum(when(is_open, size))
            ).first()
            if not active_bytes:
                return materialize(reduce(DataFrame.unionByName, converged_states))
            active_state, baseline_bytes = (
                state.filter(is_open),
                baseline_bytes or total_bytes,
            )
            if active_bytes * MIN_SHRINK_FACTOR <= baseline_bytes:
                df = scratch.store(
                    join_lookup(df, active_state, keys, "left_semi", active_bytes)
                )
                baseline_bytes = active_bytes
            state = update_state(
                join_lookup(df, active_state, keys, "inner", active_bytes)
            )
