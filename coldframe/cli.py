"""Command-line interface with one subcommand per job.

Each command is a function that takes the store and keyword options. Its usage is generated from the function's name,
docstring and signature, and ``_OPTIONS`` defines how each option is parsed.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from coldframe import domain
from coldframe.domain import (
    SOIL_THRESHOLD,
    ControlLimits,
    Grid,
    MonitorSettings,
    TrailingWindow,
)
from coldframe.ml.forecast import HORIZON_HOURS
from coldframe.ml.model import ModelUnavailableError, load_latest_model
from coldframe.ml.per_greenhouse import MAX_ROWS
from coldframe.operators.monitor import pivot_greenhouse_cells
from coldframe.operators.payloads import filter_requests_by_format
from coldframe.plans import (
    alerts,
    alignment,
    dashboard,
    device,
    ingestion,
    prediction,
    registry,
    storage,
    training,
    views,
)
from coldframe.queries.index import find_query
from coldframe.session import build_session
from coldframe.sources import catalog
from coldframe.sources.files import Location
from coldframe.sources.jdbc import Database
from coldframe.sources.scratch import materialize, scratch_scope
from coldframe.sources.store import Store, read_csv_files, read_input
from coldframe.sources.table import MissingTableError
from coldframe.streaming import control as live_control
from coldframe.streaming import monitor, requests, series
from coldframe.streaming.runner import Feed


def _instant(text: str) -> datetime:
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _database(settings_file: str) -> Database:
    options = json.loads(Path(settings_file).read_text())
    return Database(options.pop("url"), options)


_OPTIONS = {
    "after": {"type": _instant, "help": "take readings stored after this instant"},
    "after_id": {"type": int, "help": "take rows with a higher id"},
    "as_of": {
        "type": _instant,
        "default": "now",
        "required": False,
        "help": "the current time, UTC if it has no zone",
    },
    "backup": {"help": "folder of one night's backup"},
    "backups": {"help": "folder that holds a backup for each night"},
    "bucket_seconds": {"type": int, "help": "width of a time bucket"},
    "by_code": {
        "type": json.loads,
        "help": "JSON object from sensor codes to channels",
    },
    "by_id": {"type": json.loads, "help": "JSON object from sensor ids to channels"},
    "csv_folder": {"help": "folder of CSV files with headers"},
    "database": {
        "type": _database,
        "help": "JSON file with the JDBC url and any other JDBC options",
    },
    "days": {"type": int, "help": "how long readings are kept"},
    "dry_moisture": {
        "type": float,
        "help": "soil moisture below which a device irrigates",
    },
    "every_seconds": {
        "type": int,
        "help": "keep running and poll this often, instead of ending when caught up",
    },
    "files_per_batch": {"type": int, "help": "most files to take in one micro-batch"},
    "fill_limit": {
        "type": int,
        "help": "over how many rows a value is carried forward",
    },
    "follow_clock": {
        "action": "store_true",
        "help": "draw each micro-batch as of the moment it runs",
    },
    "greenhouse": {
        "type": int,
        "help": "id of a greenhouse; without it, the unregistered sensors",
    },
    "greenhouses": {"help": "Parquet load script of greenhouses"},
    "horizons": {"type": int, "nargs": "+", "help": "hours ahead"},
    "max_rows": {
        "type": int,
        "help": "most labelled rows from which one greenhouse's forest is grown",
    },
    "minutes": {"type": int, "help": "length of the trailing window"},
    "model": {"help": "folder of the saved model"},
    "name": {"help": "name of a function in coldframe.queries"},
    "per_hour": {"type": int, "help": "most alerts per sensor and hour"},
    "permits": {
        "help": "Parquet table of irrigation permits; without it, everything is permitted"
    },
    "progress": {"help": "folder in which the stream records how far it got"},
    "sensors": {"help": "Parquet load script of sensors"},
    "source": {"help": "Parquet file or folder to read"},
    "table": {"help": "name of a table in the store"},
    "threshold": {
        "type": float,
        "help": "soil moisture below which the soil counts as dry",
    },
    "until": {"type": _instant, "help": "take readings stored up to this instant"},
    "vent_co2": {"type": float, "help": "CO2 above which the vent opens"},
    "vent_temperature": {
        "type": float,
        "help": "air temperature above which the vent opens",
    },
}

# Dataclass parameters that expand to one CLI option per field.
_OPTION_GROUPS = {"feed": Feed, "grid": Grid, "limits": ControlLimits}

# Tables that gain a commit on every run and therefore benefit from compaction.
_INCREMENTAL_TABLES = {
    spec.name: spec
    for spec in (
        *catalog.STORE_TABLES.values(),
        device.DECISIONS,
        device.PUBLISHED_BATCHES,
        ingestion.ACCEPTED_BATCHES,
        ingestion.REJECTED_BATCHES,
        ingestion.REJECTED_LINES,
        prediction.SCORED_PAYLOADS,
        prediction.REJECTED_PAYLOADS,
        live_control.LIVE_DECISIONS,
        monitor.RECENT_CELLS,
        monitor.LIVE_STATUS,
        monitor.LIVE_PREDICTIONS,
        series.LATEST_VALUES,
        series.LIVE_BUCKETS,
        series.ALERT_CHANGES,
        *[
            live_table.spec
            for live_table in (
                alignment.aligned_series_spec(),
                series.build_live_soil_status(),
            )
        ],
        *[
            live_table.occupancy_spec
            for live_table in (
                alignment.aligned_series_spec(),
                series.build_live_soil_status(),
            )
        ],
    )
}

_commands: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _commands[function.__name__.replace("_", "-")] = function
    return function


def _read_permits(store: Store, path: str | None) -> DataFrame | None:
    return read_input(store.spark, path, catalog.PERMITS) if path else None


def _get_table_spec(
    name: str, specs: dict[str, catalog.TableSpec]
) -> catalog.TableSpec:
    if name not in specs:
        raise ValueError(
            f"unknown table {name!r}; choose from {', '.join(sorted(specs))}"
        )
    return specs[name]


@_command
def query(store, name, as_of):
    """Write the result of a predefined query to the table query_<name>, and show its first rows."""
    query_fn = find_query(name)
    query_kwargs = (
        {"as_of": as_of} if "as_of" in inspect.signature(query_fn).parameters else {}
    )
    result_df = query_fn(store.spark, store.origin.path, **query_kwargs)
    store.table(catalog.TableSpec(f"query_{name}")).replace(result_df).show(
        truncate=False
    )


@_command
def load_registry(store, greenhouses, sensors):
    """Upsert staged greenhouses, then register staged sensors."""
    staged_greenhouses_df = read_input(
        store.spark, greenhouses, catalog.STAGED_GREENHOUSES
    )
    staged_sensors_df = read_input(store.spark, sensors, catalog.STAGED_SENSORS)
    registry.load_registry(store, staged_greenhouses_df, staged_sensors_df).groupBy(
        "target", "outcome"
    ).count().show()


@_command
def map_channels(store, by_id=None, by_code=None):
    """Map individual sensors to channels, regardless of sensor type."""
    registry.map_channels(
        store,
        {int(sensor_id): channel for sensor_id, channel in (by_id or {}).items()},
        by_code,
    )


@_command
def ingest(store, source):
    """Validate JSON batches and append the valid ones to the readings table."""
    ingestion.ingest_batches(store, read_input(store.spark, source, catalog.BATCHES))


@_command
def screen(store, source):
    """Quarantine invalid JSON batches without ingesting any data."""
    ingestion.quarantine_invalid_batches(
        store, read_input(store.spark, source, catalog.BATCHES)
    )


@_command
def replay(store):
    """Revalidate rejected batches against the current registry and ingest those that pass."""
    ingestion.replay_rejected_batches(store)


@_command
def import_text(store, source):
    """Append the valid lines of a text export to the readings table."""
    ingestion.import_text_readings(
        store, read_input(store.spark, source, catalog.TEXT_READINGS), export=source
    )


@_command
def copy_in(
    store,
    as_of,
    table=catalog.READINGS.name,
    source=None,
    database=None,
    minutes=None,
    after_id=None,
):
    """Import missing rows from Parquet or a relational database, and reconcile readings by day."""
    if (source is None) == (database is None):
        raise ValueError("give either --source or --database")
    spec = _get_table_spec(table, catalog.STORE_TABLES)
    if database:
        window = None if minutes is None else TrailingWindow(as_of, minutes)
        source_df = materialize(database.read(store.spark, spec, window, after_id))
    elif minutes is None and after_id is None:
        source_df = read_input(store.spark, source, spec)
    else:
        raise ValueError("--minutes and --after-id go with --database")
    target_df = storage.copy_rows(store, source_df, spec)
    if spec is catalog.READINGS and (
        unreconciled_days := storage.find_unreconciled_days(
            source_df, target_df
        ).collect()
    ):
        raise ValueError(
            f"the copy differs from its source on {sorted(str(day.reading_date) for day in unreconciled_days)}"
        )


@_command
def copy_out(store, database, table=catalog.READINGS.name):
    """Export rows to a relational database, skipping those that already exist."""
    storage.export_rows(store, database, _get_table_spec(table, catalog.STORE_TABLES))


@_command
def expire(store, as_of, days=domain.RETENTION_DAYS):
    """Drop expired readings and their alerts, and print the folders that can now be deleted."""
    storage.expire_readings(store, as_of, days)
    print(*store.table(catalog.READINGS).obsolete_folders(), sep="\n")


@_command
def nightly(store, backups, as_of, days=domain.RETENTION_DAYS):
    """Back up readings and alerts, then drop those past the retention period."""
    report_df = storage.nightly_maintenance(
        store, Location(store.spark, backups), as_of, days
    )
    report_df.groupBy("table_name").sum("n_backed_up", "n_kept", "n_removed").show()


@_command
def restore(store, backup):
    """Restore readings and alerts from a backup, overwriting the current data."""
    storage.restore(store, Store(store.spark, backup))


@_command
def compact(store, table):
    """Compact a table's commits into one, and print the folders that can now be deleted."""
    target_table = store.table(_get_table_spec(table, _INCREMENTAL_TABLES))
    target_table.compact()
    print(*target_table.obsolete_folders(), sep="\n")


@_command
def control(store, source, limits, permits=None):
    """Compute ventilation, irrigation and publishing decisions for each cycle of raw samples."""
    device.run_control(
        store,
        read_input(store.spark, source, catalog.SAMPLES),
        _read_permits(store, permits),
        limits,
    )


@_command
def publish(store, source):
    """Write each healthy cycle of raw samples as a JSON batch."""
    device.publish_samples(store, read_input(store.spark, source, catalog.SAMPLES))


@_command
def samples_to_alerts(store, source, as_of, threshold=SOIL_THRESHOLD):
    """Publish raw samples, ingest the batches and raise soil alerts."""
    samples_df = read_input(store.spark, source, catalog.SAMPLES)
    device.samples_to_soil_alerts(
        store, samples_df, MonitorSettings(as_of, threshold=threshold)
    )


@_command
def align(store, grid):
    """Rebuild the aligned table from the full history."""
    alignment.build_aligned_table(store, grid)


@_command
def refresh_aligned(store, grid, after=None, until=None):
    """Merge newly stored readings into the aligned table."""
    alignment.refresh_aligned_table(store, after, until, grid).groupBy(
        "change_type"
    ).count().show()


@_command
def refresh_dashboard(
    store, as_of, minutes=domain.MONITOR_MINUTES, threshold=SOIL_THRESHOLD, model=None
):
    """Overwrite the monitoring dashboard tables."""
    dashboard.refresh_dashboard(
        store, MonitorSettings(as_of, minutes, threshold), model
    )


@_command
def show_frame(store, as_of, greenhouse=None, minutes=domain.MONITOR_MINUTES):
    """Print a greenhouse's recent readings, pivoted to one column per observed sensor."""
    settings = MonitorSettings(as_of, minutes)
    pivoted_df = pivot_greenhouse_cells(
        views.read_all_sensor_cells(store, settings), greenhouse
    )
    pivoted_df.show(
        settings.widest.minutes * 60 // Grid().bucket_seconds + 1, truncate=False
    )


@_command
def range_alerts(store, per_hour=domain.ALERTS_PER_HOUR):
    """Log alerts for readings outside their sensor type's range."""
    alerts.raise_range_alerts(store, per_hour)


@_command
def crop_alerts(store, per_hour=domain.ALERTS_PER_HOUR):
    """Open, grade and resolve alerts based on the stored crop ranges, and log the new ones."""
    alerts.refresh_crop_alerts(store, per_hour)
    alerts.log_crop_alerts(store)


@_command
def train(
    store, model, as_of, minutes=domain.TRAINING_MINUTES, threshold=SOIL_THRESHOLD
):
    """Train, evaluate and save the irrigation classifier."""
    training.train_irrigation_model(
        store, TrailingWindow(as_of, minutes), model, threshold
    )


@_command
def tune(
    store, model, as_of, minutes=domain.TRAINING_MINUTES, threshold=SOIL_THRESHOLD
):
    """Cross-validate random forest sizes and save a model trained with the best one."""
    training.tune_forest(store, TrailingWindow(as_of, minutes), model, threshold).show()


@_command
def train_each(
    store,
    as_of,
    minutes=domain.TRAINING_MINUTES,
    threshold=SOIL_THRESHOLD,
    max_rows=MAX_ROWS,
):
    """Train and save one random forest per greenhouse."""
    training.train_per_greenhouse(
        store, TrailingWindow(as_of, minutes), threshold, max_rows
    )


@_command
def describe_model(store, model):
    """Print a saved model's features, threshold and other metadata."""
    print(json.dumps(asdict(load_latest_model(model).metadata), indent=2))


@_command
def predict_last(store, model, as_of, minutes=domain.PREDICTION_MINUTES):
    """Score each greenhouse's latest complete row in the trailing window."""
    prediction.predict_last_complete(store, model, TrailingWindow(as_of, minutes))


@_command
def predict_each(
    store, as_of, minutes=domain.PREDICTION_MINUTES, threshold=SOIL_THRESHOLD
):
    """Score each greenhouse's latest complete row in the window with its own model, falling back to the moisture rule."""
    prediction.predict_per_greenhouse(store, TrailingWindow(as_of, minutes), threshold)


@_command
def predict_now(store, model):
    """Score each greenhouse on the latest value of every channel."""
    prediction.predict_now(store, model)


@_command
def predict_csv(store, model, source=None, csv_folder=None):
    """Score manually supplied features from a table's CSV requests or a folder of CSV files."""
    if (source is None) == (csv_folder is None):
        raise ValueError("give either --source or --csv-folder")
    if source:
        csv_files_df = filter_requests_by_format(
            read_input(store.spark, source, catalog.SCORING_REQUESTS), "csv"
        )
    else:
        csv_files_df = read_csv_files(store.spark, csv_folder)
    prediction.predict_manual_features(store, model, csv_files_df)


@_command
def score(store, model, source):
    """Score the JSON requests in a table."""
    prediction.score_payloads(
        store, model, read_input(store.spark, source, catalog.SCORING_REQUESTS)
    )


@_command
def score_history(store, model):
    """Log the model's prediction for every complete aligned row."""
    prediction.score_history(store, model)


@_command
def forecast(store, model, as_of, horizons=HORIZON_HOURS, threshold=SOIL_THRESHOLD):
    """Train and save the forecasting model, and log whether each greenhouse's soil will be dry."""
    prediction.forecast_irrigation_need(store, model, as_of, horizons, threshold)


@_command
def stream_ingest(store, feed):
    """Ingest JSON batches as they arrive."""
    requests.start_ingest(store, feed).awaitTermination()


@_command
def stream_score(store, feed, model):
    """Score JSON requests as they arrive."""
    requests.start_scoring(store, feed, model).awaitTermination()


@_command
def stream_control(store, feed, limits, permits=None):
    """Update the control decisions as raw samples arrive."""
    live_control.start_control(
        store, feed, _read_permits(store, permits), limits
    ).awaitTermination()


@_command
def stream_latest(store, feed):
    """Update each sensor's latest value as readings arrive."""
    series.start_latest_values(store, feed).awaitTermination()


@_command
def stream_buckets(store, feed, grid):
    """Update the time buckets as readings arrive."""
    series.start_buckets(store, feed, grid).awaitTermination()


@_command
def stream_aligned(store, feed, grid):
    """Update the forward-filled table as readings arrive."""
    series.start_forward_fill(store, feed, grid).awaitTermination()


@_command
def stream_alerts(store, feed, threshold=SOIL_THRESHOLD):
    """Log soil alerts as they are raised and cleared."""
    series.start_alert_changes(store, feed, threshold).awaitTermination()


@_command
def stream_monitor(
    store, feed, as_of, follow_clock=False, threshold=SOIL_THRESHOLD, model=None
):
    """Update the KPIs, soil alerts and predictions as readings arrive."""
    settings = MonitorSettings(as_of, threshold=threshold)
    monitor.start_monitor(store, feed, settings, model, follow_clock).awaitTermination()


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "store"
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        if parameter.name in _OPTION_GROUPS:
            _add_options(parser, _OPTION_GROUPS[parameter.name])
        else:
            inferred_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **{**inferred_kwargs, **_OPTIONS[parameter.name]},
            )


def _build_arguments(function: Callable, options: dict) -> dict:
    names = [parameter.name for parameter in _get_cli_parameters(function)]
    groups = {
        name: _OPTION_GROUPS[name](**_build_arguments(_OPTION_GROUPS[name], options))
        for name in names
        if name in _OPTION_GROUPS
    }
    return {name: groups[name] if name in groups else options[name] for name in names}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coldframe", description="Telemetry jobs for a fleet of greenhouses."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _commands.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.add_argument("--store", required=True, help="folder of the store")
        subparser.add_argument(
            "--output",
            help="write to this folder instead, and leave the store as it is",
        )
        _add_options(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coldframe").setLevel(logging.INFO)

    spark = build_session()
    store = Store(spark, options["store"])
    if options["output"]:
        store = store.branch(options["output"])
    if options.get("model"):
        options["model"] = Location(spark, options["model"])
    command = _commands[options["command"]]
    try:
        with scratch_scope(spark):
            command(store, **_build_arguments(command, options))
    except (MissingTableError, ModelUnavailableError, ValueError) as error:
        print(f"coldframe: {error}", file=sys.stderr)
        return 1
    return 0
