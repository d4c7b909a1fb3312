"""Streaming ingestion and scoring. Each micro-batch runs the batch job, which skips already processed requests."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from coldframe.ml.model import load_latest_model
from coldframe.plans.ingestion import ingest_batches
from coldframe.plans.prediction import score_payloads
from coldframe.sources.catalog import BATCHES, SCORING_REQUESTS
from coldframe.sources.files import Location
from coldframe.sources.store import Store
from coldframe.streaming.runner import Feed


def start_ingest(store: Store, source: Feed) -> StreamingQuery:
    """Append each valid batch to the readings table exactly once, and quarantine invalid batches with their errors.

    The registry is reloaded for every micro-batch, so a sensor is accepted as soon as it is registered.
    """
    return source.start(
        source.read(store.spark, BATCHES),
        lambda batches_df: ingest_batches(store, batches_df),
    )


def start_scoring(
    store: Store, source: Feed, model_location: Location
) -> StreamingQuery:
    """Score each JSON request once with the latest saved model. Fails fast if no model exists."""
    load_latest_model(model_location)
    requests_df = source.read(store.spark, SCORING_REQUESTS)
    return source.start(
        requests_df, lambda batch_df: score_payloads(store, model_location, batch_df)
    )
