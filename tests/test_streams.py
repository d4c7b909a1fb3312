"""Test that streaming results match batch results regardless of input order, batching, redelivery or restarts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from coldframe.domain import CHANNELS, MonitorSettings
from coldframe.ml.model import ModelUnavailableError
from coldframe.plans import alignment, dashboard, ingestion, prediction
from coldframe.queries import ingestion_sql, streams_sql
from coldframe.queries.common import AS_OF
from coldframe.queries.session_model import get_model_location
from coldframe.sources.catalog import (
    BATCHES,
    PERMITS,
    READINGS,
    SAMPLES,
    SCORING_REQUESTS,
)
from coldframe.sources.store import Store
from coldframe.streaming import control, monitor, requests, series
from coldframe.streaming.runner import Feed
from tests.builders import ago, readings, write_store, write_file
from tests.compare import assert_same_rows, run_sql
from tests.unruly import generate_edge_case_tables


@pytest.fixture
def store(spark, unruly_fleet) -> Store:
    return Store(spark, unruly_fleet).branch(without=[READINGS])


@pytest.fixture
def deliver(tmp_path, stop_before_writing):
    """Return a helper that streams a table in random order from four files. The query restarts after the first two
    files, fails on the third just before writing the ``stop_at`` table, and then resumes from its checkpoint.
    """

    def run_stream(
        spec, start_query, stop_at: str, arrives_first=lambda row: False
    ) -> None:
        rows = generate_edge_case_tables(seed=1)[spec.name]
        Random(0).shuffle(rows)
        rows.sort(key=arrives_first, reverse=True)
        offsets = [
            0,
            len(rows) // 3,
            2 * len(rows) // 3,
            len(rows) - len(rows) // 50,
            len(rows),
        ]
        source = Feed(
            str(tmp_path / "inbox"), str(tmp_path / "progress"), files_per_batch=1
        )

        def write_input_files(*parts: int) -> None:
            for part in parts:
                write_file(
                    tmp_path / "inbox" / f"{part}.parquet",
                    spec,
                    rows[offsets[part] : offsets[part + 1]],
                )

        write_input_files(0, 1)
        start_query(source).awaitTermination()
        write_input_files(2, 3)
        stop_before_writing(stop_at)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query(source).awaitTermination()
        start_query(source).awaitTermination()

    return run_stream


def _assert_table_matches(store: Store, spec, sql: str) -> None:
    columns, expected = run_sql(store.origin.path, sql)
    assert_same_rows(store.read(spec).select(columns), expected)


def test_ingest(store, deliver):
    deliver(
        BATCHES,
        lambda source: requests.start_ingest(store, source),
        stop_at="accepted_batches",
    )
    _assert_table_matches(store, READINGS, streams_sql.STREAM_INGEST)
    rejected_sql = f"SELECT batch_id, verdict FROM ({ingestion_sql.BATCH_VERDICTS}) WHERE verdict <> 'accepted'"
    _assert_table_matches(store, ingestion.REJECTED_BATCHES, rejected_sql)
    ids = sorted(row.id for row in store.read(READINGS).collect())
    assert ids == list(range(1, len(ids) + 1))


def test_control(store, deliver):
    deliver(
        SAMPLES,
        lambda source: control.start_control(store, source, store.read(PERMITS)),
        "control_decisions_live",
    )
    _assert_table_matches(store, control.LIVE_DECISIONS, streams_sql.STREAM_CONTROL)


def test_latest_values(store, deliver):
    deliver(
        READINGS,
        lambda source: series.start_latest_values(store, source),
        stop_at="latest_values",
    )
    _assert_table_matches(store, series.LATEST_VALUES, streams_sql.STREAM_LATEST)


def test_buckets(store, deliver):
    deliver(
        READINGS,
        lambda source: series.start_buckets(store, source),
        stop_at="buckets_live",
    )
    _assert_table_matches(store, series.LIVE_BUCKETS, streams_sql.STREAM_BUCKETS)


def test_forward_fill(store, deliver):
    deliver(
        READINGS,
        lambda source: series.start_forward_fill(store, source),
        stop_at="aligned",
    )
    _assert_table_matches(
        store, alignment.aligned_series_spec().spec, streams_sql.STREAM_FORWARD_FILL
    )


@pytest.mark.parametrize("stop_at", ["soil_alert_changes", "soil_status_live"])
def test_alert_changes(store, deliver, stop_at):
    deliver(READINGS, lambda source: series.start_alert_changes(store, source), stop_at)
    _assert_table_matches(store, series.ALERT_CHANGES, streams_sql.STREAM_ALERT_CHANGES)


def test_monitor(spark, fleet, store, deliver):
    """Deliver old readings first so that the monitor falls back to wide windows and later narrows them."""
    settings = MonitorSettings(AS_OF)
    model_location = get_model_location(spark, fleet, AS_OF)
    deliver(
        READINGS,
        lambda source: monitor.start_monitor(store, source, settings, model_location),
        stop_at="monitor_status",
        arrives_first=lambda row: row["timestamp_leitura"] < ago(hours=1),
    )
    _assert_table_matches(store, monitor.LIVE_STATUS, streams_sql.STREAM_MONITOR)
    expected_df = dashboard.refresh_dashboard(
        Store(spark, store.origin.path).branch(), settings, model_location
    )
    assert_same_rows(
        store.read(monitor.LIVE_PREDICTIONS),
        expected_df.select(monitor.LIVE_PREDICTIONS.columns),
    )


def test_monitor_drops_stale_channel_when_window_narrows(spark, tmp_path):
    store = Store(
        spark, write_store(tmp_path, ("co2", ago(hours=3), 400), ("bateria", ago(), 3))
    )
    for reading_id, expected in ((1, [("co2", 360)]), (2, [])):
        batch_df = store.read(READINGS).filter(f"id = {reading_id}")
        monitor.refresh_monitor(
            store, batch_df, MonitorSettings(AS_OF), model_at=None, clock_moved=False
        )
        assert (
            store.read(monitor.LIVE_STATUS)
            .select("channel", "window_minutes")
            .collect()
            == expected
        )


def test_future_readings_become_visible_as_clock_advances(spark, tmp_path):
    store = Store(
        spark,
        write_store(
            tmp_path,
            *[(CHANNELS[0], ago(seconds=-second), second) for second in (0, 5, 10)],
        ),
    )
    batch_df = store.read(READINGS)
    for second, expected in (
        (0, [(0.0,)]),
        (7, [(5.0,)]),
        (10, [(10.0,)]),
        (90_000, []),
    ):
        settings = MonitorSettings(AS_OF + timedelta(seconds=second))
        monitor.refresh_monitor(
            store, batch_df, settings, model_at=None, clock_moved=True
        )
        assert store.read(monitor.LIVE_STATUS).select("latest").collect() == expected
        batch_df = batch_df.limit(0)
    monitor.refresh_monitor(
        store,
        batch_df,
        MonitorSettings(AS_OF + timedelta(days=2)),
        model_at=None,
        clock_moved=True,
    )
    assert not store.table(monitor.RECENT_CELLS).days()


def test_polling_monitor_uses_wall_clock_time(spark, tmp_path):
    store = Store(spark, write_store(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    write_file(
        input_dir / "new.parquet",
        READINGS,
        readings(("umid_solo", datetime.now(timezone.utc), 12)),
    )
    source = Feed(str(input_dir), str(tmp_path / "progress"), every_seconds=1)
    query = monitor.start_monitor(
        store, source, MonitorSettings(AS_OF), follow_clock=True
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.read(monitor.LIVE_STATUS).collect() == [
        (1, "umid_solo", 60, 12, 12, "low")
    ]


def test_scoring(spark, fleet, store, deliver):
    model_location = get_model_location(spark, fleet, AS_OF)
    expected_df = prediction.score_payloads(
        store.branch(), model_location, store.read(SCORING_REQUESTS)
    )
    deliver(
        SCORING_REQUESTS,
        lambda source: requests.start_scoring(store, source, model_location),
        stop_at="unusable_payloads",
    )
    assert_same_rows(store.read(prediction.SCORED_PAYLOADS), expected_df)
    rejected_rows = store.read(prediction.REJECTED_PAYLOADS).collect()
    assert sorted(row.pedido_id for row in rejected_rows) == [
        0,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
    ]


def test_scoring_does_not_start_without_model(store, tmp_path):
    with pytest.raises(ModelUnavailableError):
        requests.start_scoring(
            store,
            Feed(str(tmp_path), str(tmp_path / "progress")),
            store.location / "nothing",
        )
