"""End-to-end tests that run CLI commands against a store."""

from __future__ import annotations

import json

import pytest

from coldframe.cli import main
from coldframe.queries import monitoring_sql
from coldframe.sources.catalog import READINGS, TableSpec
from coldframe.sources.store import Store
from tests.compare import assert_matches_sql

AS_OF = "--as-of 2025-06-18T12:00:00-03:00"


@pytest.fixture
def run(spark, small_fleet, tmp_path):
    def run_command(command: str) -> int:
        args = [arg.format(data=small_fleet, tmp=tmp_path) for arg in command.split()]
        return main([*args, "--store", small_fleet, "--output", str(tmp_path / "out")])

    return run_command


@pytest.fixture
def output(spark, small_fleet, tmp_path) -> Store:
    return Store(spark, small_fleet).branch(str(tmp_path / "out"))


def _assert_written(output: Store, *tables: str) -> None:
    for name in tables:
        assert not output.read(TableSpec(name)).isEmpty(), name


def test_runs_query_by_name(run, output, small_fleet):
    assert run(f"query --name soil_alert {AS_OF}") == 0
    assert_matches_sql(
        output.read(TableSpec("query_soil_alert")),
        small_fleet,
        monitoring_sql.SOIL_ALERT,
    )


def test_show_frame_prints_wide_format(run, capsys):
    assert run(f"show-frame --greenhouse 1 {AS_OF}") == 0
    header = capsys.readouterr().out.splitlines()[1]
    assert {"bucket_ts", "umid_solo", "co2"} <= {
        name.strip() for name in header.split("|")
    }


def test_ingestion_and_maintenance_commands(run, output):
    initial_count = output.read(READINGS).count()
    for command in (
        "screen --source {data}/lotes.parquet",
        "ingest --source {data}/lotes.parquet",
        "load-registry --greenhouses {data}/estufas_carga.parquet --sensors {data}/sensores_carga.parquet",
        "replay",
        "import-text --source {data}/leituras_texto.parquet",
        "publish --source {data}/amostras_adc.parquet",
        f"samples-to-alerts --source {{data}}/amostras_adc.parquet {AS_OF}",
    ):
        assert run(command) == 0
    count_after_ingest = output.read(READINGS).count()
    assert count_after_ingest > initial_count

    for command in (
        "copy-in --source {data}/leituras.parquet",
        "compact --table leituras",
        "compact --table accepted_batches",
        "stream-ingest --source {data}/lotes.parquet --progress {tmp}/progress",
    ):
        assert run(command) == 0
    assert (
        output.read(READINGS).count()
        == output.read(READINGS).select("id").distinct().count()
        == count_after_ingest
    )
    assert (
        run(f"nightly --backups {{tmp}}/backups {AS_OF}")
        == run(f"expire --days 30 {AS_OF}")
        == 0
    )
    assert output.read(READINGS).count() < count_after_ingest
    assert run("restore --backup {tmp}/backups/20250618T150000Z") == 0
    assert output.read(READINGS).count() == count_after_ingest


def test_monitoring_and_control_commands(run, output):
    for command in (
        "control --source {data}/amostras_adc.parquet --permits {data}/permissoes.parquet --dry-moisture 40",
        "align --bucket-seconds 60 --fill-limit 3",
        "refresh-aligned --until 2025-06-18T14:00:00",
        "range-alerts --per-hour 3",
        "crop-alerts",
        'map-channels --by-id {{"1":"luz"}}',
        f"refresh-dashboard {AS_OF} --minutes 0 --threshold 45",
        "stream-control --source {data}/amostras_adc.parquet --progress {tmp}/control",
        f"stream-monitor --source {{data}}/leituras.parquet --progress {{tmp}}/monitor {AS_OF}",
        *[
            f"stream-{name} --source {{data}}/leituras.parquet --progress {{tmp}}/{name}"
            for name in ("latest", "buckets", "aligned", "alerts")
        ],
    ):
        assert run(command) == 0
    _assert_written(
        output,
        "control_decisions",
        "aligned",
        "aligned_60s_fill3",
        "alertas",
        "dashboard_status",
    )
    _assert_written(
        output,
        "control_decisions_live",
        "monitor_status",
        "latest_values",
        "buckets_live",
    )


def test_training_and_prediction_commands(run, output, capsys):
    for command in (
        f"train {AS_OF} --threshold 35",
        f"predict-last {AS_OF}",
        "predict-now",
        "predict-csv --source {data}/pedidos_predicao.parquet",
        "score --source {data}/pedidos_predicao.parquet",
        "stream-score --source {data}/pedidos_predicao.parquet --progress {tmp}/progress",
        "score-history",
        "describe-model",
    ):
        assert run(f"{command} --model {{tmp}}/model") == 0
    assert json.loads(capsys.readouterr().out)["umidade_solo_threshold"] == 35
    assert run(f"train-each {AS_OF}") == run(f"predict-each {AS_OF}") == 0
    assert run(f"forecast {AS_OF} --horizons 1 2 --model {{tmp}}/forecaster") == 0
    _assert_written(
        output,
        "training_rows",
        "current_predictions",
        "scored_payloads",
        "greenhouse_forests",
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("predict-now --model {tmp}/nothing", "no saved model"),
        ("restore --backup {tmp}/nothing", "leituras not found"),
        ("refresh-aligned --after 2025-06-18T14:00:00", "build it first"),
        ("refresh-dashboard --threshold 200", "5..100"),
        ("query --name weather", "unknown query"),
        ("copy-in", "either --source or --database"),
    ],
)
def test_invalid_command_fails_with_error_message(run, capsys, line, complaint):
    assert run(line) == 1
    assert complaint in capsys.readouterr().err
