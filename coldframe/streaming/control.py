"""Streaming job that computes control decisions from raw samples."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coldframe.domain import ControlLimits
from coldframe.plans.device import DECISIONS, run_control
from coldframe.sources.catalog import SAMPLES
from coldframe.sources.store import Store
from coldframe.streaming.runner import Feed

LIVE_DECISIONS = replace(DECISIONS, name="control_decisions_live")


def start_control(
    store: Store,
    source: Feed,
    permits_df: DataFrame | None = None,
    limits: ControlLimits = ControlLimits(),
) -> StreamingQuery:
    """Start a query that computes a cycle's decision on its first sample and updates it on each new one, however late."""
    samples_df = source.read(store.spark, SAMPLES)
    return source.start(
        samples_df,
        lambda batch_df: run_control(
            store, batch_df, permits_df, limits, LIVE_DECISIONS
        ),
    )
