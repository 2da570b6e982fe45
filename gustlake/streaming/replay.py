"""Replay a stored message log to a consumer in arrival order, e.g. for a backfill."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from gustlake.sources.live import MessageLog
from gustlake.streaming.sinks import await_termination


def split_by_arrival_time(
    messages: DataFrame, boundaries: Sequence[dt.datetime | Column]
) -> list[DataFrame]:
    """Split messages into batches before, between and after ascending arrival time boundaries."""
    batches = []
    for start, end in pairwise([None, *boundaries, None]):
        batch_df = (
            messages if start is None else messages.filter(col("received_at") >= start)
        )
        batches.append(
            batch_df if end is None else batch_df.filter(col("received_at") < end)
        )
    return batches


def split_evenly(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split messages into batches covering equal intervals of arrival time."""
    arrival_us = unix_micros("received_at")
    min_us, max_us = (
        ts or 0 for ts in messages.agg(F.min(arrival_us), F.max(arrival_us)).first()
    )
    boundaries = [
        min_us + (max_us - min_us) * i // num_batches for i in range(1, num_batches)
    ]
    return split_by_arrival_time(
        messages, [timestamp_micros(lit(boundary)) for boundary in boundaries]
    )


def replay(
    batches: Iterable[DataFrame],
    log: MessageLog,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Append each batch to the log, then run the consumer until it has processed it and stopped."""
    for batch_df in batches:
        log.append(batch_df)
        await_termination(start_query())
