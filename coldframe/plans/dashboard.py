"""Build the tables for the monitoring dashboard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from coldframe.domain import MonitorSettings
from coldframe.ml.model import Model, ModelUnavailableError, load_latest_model
from coldframe.ml.scoring import with_prediction_confidence
from coldframe.operators import monitor
from coldframe.plans import views
from coldframe.sources.catalog import TableSpec
from coldframe.sources.files import Location
from coldframe.sources.scratch import materialize
from coldframe.sources.store import Store

log = logging.getLogger(__name__)

STATUS = TableSpec("dashboard_status")
KPIS = TableSpec("dashboard_kpis")
CHARTS = TableSpec("dashboard_charts")
LAST_ROWS = TableSpec("dashboard_last_rows")


def load_optional_model(location: Location | None) -> Model | None:
    """Load the latest model or return None. An unavailable model only logs a warning, so monitoring can continue."""
    try:
        return load_latest_model(location) if location else None
    except ModelUnavailableError as error:
        log.warning("monitoring without predictions: %s", error)
        return None


def refresh_dashboard(
    store: Store, settings: MonitorSettings, model_dir: Location | None = None
) -> DataFrame:
    """Overwrite the status, KPI, chart and last-rows tables from one consistent snapshot and return the status."""
    monitor_df = materialize(views.read_monitor_frame(store, settings))
    results = {
        STATUS: with_prediction_confidence(
            monitor.soil_alert(monitor_df, settings.threshold),
            load_optional_model(model_dir),
        ),
        KPIS: monitor.kpi_summary(monitor_df),
        CHARTS: monitor.chart_series(monitor_df),
        LAST_ROWS: monitor.tail_rows(monitor_df),
    }
    return store.replace_all(results)[0]
