"""Tests for atomic, exactly-once ingestion of readings into the store."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coldframe.domain import ControlLimits, MonitorSettings
from coldframe.plans import device, ingestion
from coldframe.plans.registry import load_sensors
from coldframe.queries.common import AS_OF, read_raw_input
from coldframe.queries.device import assemble_cycles
from coldframe.queries.ingestion import batch_verdicts
from coldframe.sources.catalog import (
    BATCHES,
    PERMITS,
    READINGS,
    SAMPLES,
    STAGED_SENSORS,
    TEXT_READINGS,
)
from coldframe.sources.store import Store
from tests.builders import NOW, ago, make_batch, make_cycle, element, write_store
from tests.compare import assert_same_rows
from tests.conftest import Stopped

GHOST = element(codigo_sensor=" ghost")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store with one reading, two valid batches (one delivered twice) and three invalid batches."""
    valid = [
        make_batch(1, [element(), element()]),
        *[make_batch(2, [element("luz", ts="1970-01-01T00:00:05")], ago(days=2))] * 2,
    ]
    invalid = [
        make_batch(3, [element(), GHOST], ago(hours=1)),
        make_batch(4, [GHOST, element(valor="12,5")]),
        make_batch(5, "["),
    ]
    staged = {
        "seq": 1,
        "id": 900,
        "estufa_id": 1,
        "tipo_codigo": "luz",
        "codigo_sesnor": "GHOST",
    }
    staged["data_instalacao"] = NOW
    return Store(
        spark,
        write_store(
            tmp_path, ("co2", NOW, 400), lotes=valid + invalid, sensores_carga=[staged]
        ),
    )


def _read_stored_readings(store: Store):
    return store.read(READINGS).select("id", "batch_id", "pos")


EXPECTED_READINGS = [(1, None, None), (2, 1, 0), (3, 1, 1), (4, 2, 0)]


def test_reports_first_validation_error_per_element(spark, tmp_path):
    cases = [
        (5, "bad_element"),
        ({"valor": "x"}, "empty_code"),
        (element(codigo_sensor="\t"), "empty_code"),
        ({"codigo_sensor": "ghost"}, "unknown_sensor"),
        (element(valor="12,5", ts="x"), "bad_value"),
        (element(valor=1_000_000), "bad_value"),
        (element(ts="x"), "bad_ts"),
    ]
    data_dir = write_store(
        tmp_path, lotes=[make_batch(1, [element(), *[payload for payload, _ in cases]])]
    )
    assert batch_verdicts(spark, data_dir).collect() == [
        (1, "rejected", 8, 0, [reason for _, reason in cases])
    ]


def test_ingestion_coerces_fields_and_applies_defaults(spark, tmp_path):
    body = [
        element(codigo_sensor=" umid_solo-1\n", valor=" 12.5", ts=""),
        element(valor=True, raw_data=None),
    ]
    store = Store(spark, write_store(tmp_path, lotes=[make_batch(1, body)]))
    readings = ingestion.ingest_batches(store, store.read(BATCHES)).readings
    assert readings.orderBy("id").select(READINGS.columns).collect() == [
        (1, 104, Decimal("12.5"), NOW, None, "normal", "{}", NOW),
        (2, 104, Decimal(1), NOW, None, "normal", "null", NOW),
    ]


def test_preserves_json_number_literals_and_key_order(spark, tmp_path):
    raw_data = [
        '{"z":12345678901234567.25,"a":[1e400,-0,1.50,{"y":"\\" 1.5,","b":7}]}',
        '{"n":1E+2}',
        "2.50",
        '"1e3"',
    ]
    elements = [
        f'{{"codigo_sensor":"LUZ-1","valor":1.00004999999999999999e0 ,"raw_data":{raw}}}'
        for raw in raw_data
    ]
    codes = '[{"codigo_sensor":1e3},{"codigo_sensor":1.50},{"codigo_sensor":[1.0]}]'
    store = Store(
        spark,
        write_store(
            tmp_path,
            lotes=[make_batch(1, f"[{','.join(elements)}]"), make_batch(2, codes)],
        ),
    )
    readings = ingestion.ingest_batches(store, store.read(BATCHES)).readings
    assert readings.orderBy("pos").select("valor", "raw_data").collect() == [
        (Decimal(1), raw) for raw in raw_data
    ]
    assert store.read(ingestion.REJECTED_BATCHES).select(
        "faults.codigo_sensor"
    ).collect() == [(["1e3", "1.50", "[1.0]"],)]


def test_malformed_body_is_rejected_without_element_errors(spark, tmp_path):
    valid = '{"codigo_sensor":"LUZ-1","valor":1}'
    bodies = [
        str([element()] * 6),
        f'[{valid}],"end of document"] junk',
        f"[{valid},01.5]",
        f"[{valid},1.]",
        "[{1.5:2.5}]",
    ]
    store = Store(
        spark,
        write_store(
            tmp_path,
            lotes=[make_batch(*id_and_body) for id_and_body in enumerate(bodies)],
        ),
    )
    assert ingestion.ingest_batches(store, store.read(BATCHES)).inserted == 0
    rejected = store.read(ingestion.REJECTED_BATCHES).select("verdict", "faults")
    assert rejected.collect() == [("bad_body", [])] * len(bodies)


def test_stored_errors_match_batch_validation_results(spark, fleet):
    store = Store(spark, fleet).branch()
    ingestion.ingest_batches(store, store.read(BATCHES))
    expected = (
        batch_verdicts(spark, fleet)
        .filter("verdict <> 'accepted'")
        .select("batch_id", "verdict", "reasons")
    )
    assert_same_rows(
        store.read(ingestion.REJECTED_BATCHES).select(
            "batch_id", "verdict", "faults.reason"
        ),
        expected,
    )


def test_rejected_batch_writes_no_readings_and_records_all_errors(store):
    assert ingestion.ingest_batches(store, store.read(BATCHES)).inserted == 3
    assert_same_rows(_read_stored_readings(store), EXPECTED_READINGS)
    assert_same_rows(
        store.read(ingestion.ACCEPTED_BATCHES).select("batch_id", "inseridos"),
        [(1, 2), (2, 1)],
    )
    assert store.read(ingestion.REJECTED_BATCHES).orderBy("batch_id").select(
        "verdict", "faults"
    ).collect() == [
        ("rejected", [(1, " ghost", "unknown_sensor")]),
        (
            "rejected",
            [(0, " ghost", "unknown_sensor"), (1, "UMID_SOLO-1", "bad_value")],
        ),
        ("bad_body", []),
    ]


@pytest.mark.parametrize("table", ["leituras", "accepted_batches", "rejected_batches"])
def test_retry_after_interruption_is_idempotent(store, stop_before_writing, table):
    stop_before_writing(table)
    with pytest.raises(Stopped):
        ingestion.ingest_batches(store, store.read(BATCHES))
    ingestion.ingest_batches(store, store.read(BATCHES))
    assert ingestion.ingest_batches(store, store.read(BATCHES)).inserted == 0
    assert_same_rows(_read_stored_readings(store), EXPECTED_READINGS)
    assert_same_rows(
        store.read(ingestion.REJECTED_BATCHES).select("batch_id"), [(3,), (4,), (5,)]
    )


def test_replay_recovers_batch_after_sensor_is_registered(store, stop_before_writing):
    ingestion.ingest_batches(store, store.read(BATCHES))
    load_sensors(store, store.read(STAGED_SENSORS))
    stop_before_writing("rejected_batches")
    with pytest.raises(Stopped):
        ingestion.replay_rejected_batches(store)
    assert ingestion.replay_rejected_batches(store).inserted == 0

    recovered = (
        store.read(READINGS)
        .filter("id > 4")
        .select("id", "sensor_id", "timestamp_leitura")
    )
    assert_same_rows(recovered, [(5, 104, ago(hours=1)), (6, 900, ago(hours=1))])
    assert_same_rows(
        store.read(ingestion.REJECTED_BATCHES).select("batch_id"), [(4,), (5,)]
    )


def test_text_import_is_idempotent_per_export_name(spark, tmp_path):
    line = {
        "codigo_sensor": "luz-1",
        "valor": "1,5",
        "timestamp_leitura": "2025-06-18 15:00:00",
    }
    lines = [{**line, "linha_id": 1}, {**line, "linha_id": 2, "valor": " x"}]
    store = Store(spark, write_store(tmp_path, leituras_texto=lines))
    export = store.read(TEXT_READINGS)
    results = [
        ingestion.import_text_readings(store, export, name)
        for name in ("may", "may", "june")
    ]
    assert [result.inserted for result in results] == [1, 0, 1]
    rejected = store.read(ingestion.REJECTED_LINES).select(
        "export", "linha_id", "valor", "reason"
    )
    assert_same_rows(
        rejected, [("may", 2, " x", "bad_value"), ("june", 2, " x", "bad_value")]
    )


def test_imports_new_content_under_reused_export_name(spark, tmp_path):
    line = {"codigo_sensor": "luz-1", "timestamp_leitura": "2025-06-18 15:00:00"}
    lines = [
        {**line, "linha_id": 1, "valor": "1"},
        {**line, "linha_id": 2, "valor": "x"},
    ]
    store = Store(spark, write_store(tmp_path, leituras_texto=lines))
    original = store.read(TEXT_READINGS)
    for export in (
        original,
        original.withColumn("valor", F.concat("valor", F.lit("5"))),
    ):
        assert ingestion.import_text_readings(store, export, "daily").inserted == 1
    assert_same_rows(
        store.read(ingestion.REJECTED_LINES).select("valor"), [("x",), ("x5",)]
    )


def test_incremental_control_matches_single_run(spark, unruly_fleet):
    store = Store(spark, unruly_fleet).branch()
    samples = store.read(SAMPLES)
    permits = store.read(PERMITS)
    expected = device.run_control(Store(spark, unruly_fleet).branch(), samples, permits)
    for predicate in ("sample_no <> 9", "sample_no >= 8"):
        device.run_control(store, samples.filter(predicate), permits)
    assert_same_rows(store.read(device.DECISIONS).select(expected.columns), expected)


def test_air_averages_use_only_valid_sample_pairs(spark, tmp_path):
    samples = make_cycle(NOW)
    for sample, pair in zip(
        samples, [(0, 0), (4095, 4095), (4095, -1), (5000, 0), (-1, -1)]
    ):
        sample["adc_temp_ar"], sample["adc_umid_ar"] = pair
    averaged = assemble_cycles(
        spark, write_store(tmp_path, amostras_adc=samples + samples[:1])
    ).first()
    assert (averaged.temp_ar, averaged.umid_ar, averaged.air_ok) == (27.5, 55, True)


def test_control_applies_limits_without_permits(spark, tmp_path):
    samples = [
        *make_cycle(ago(seconds=15), temp_ar=2457, co2=2110, umid_solo=2253),
        *make_cycle(ago(seconds=10), temp_ar=2621, umid_solo=2252),
        *make_cycle(ago(seconds=5), temp_ar=-1, co2=2113, umid_solo=400),
        *make_cycle(NOW, umid_solo=None, co2=None),
    ]
    store = Store(spark, write_store(tmp_path, amostras_adc=samples))

    def compute_decisions(limits: ControlLimits):
        device.run_control(store, store.read(SAMPLES), limits=limits)
        return (
            store.read(device.DECISIONS)
            .orderBy("cycle_ts")
            .select("vent_angle", "irrigate", "published")
            .collect()
        )

    assert compute_decisions(ControlLimits()) == [
        (0, False, True),
        (90, True, True),
        (90, False, False),
        (0, False, True),
    ]
    relaxed = ControlLimits(vent_temperature=35, vent_co2=1500, dry_moisture=60)
    assert compute_decisions(relaxed) == [
        (0, True, True),
        (0, True, True),
        (0, False, False),
        (0, False, True),
    ]


@pytest.mark.parametrize("table", ["leituras", "device_soil_alerts"])
def test_soil_alert_pipeline_stores_each_cycle_once_after_retry(
    spark, tmp_path, stop_before_writing, table
):
    cycles = [
        *make_cycle(ago(minutes=2), temp_solo=None),
        *make_cycle(ago(minutes=1), umid_solo=310),
        *make_cycle(NOW, co2=None),
    ]
    data_dir = write_store(tmp_path, amostras_adc=cycles)
    store = Store(spark, data_dir)
    samples = read_raw_input(spark, data_dir, SAMPLES)
    stop_before_writing(table)
    with pytest.raises(Stopped):
        device.samples_to_soil_alerts(store, samples, MonitorSettings(AS_OF))
    summary = device.samples_to_soil_alerts(store, samples, MonitorSettings(AS_OF))
    assert summary.collect() == [(1, 3, 2, 1, 6, ago(minutes=1), 7.5702, "low")]
    assert (
        store.read(READINGS).count(),
        store.read(ingestion.REJECTED_BATCHES).count(),
    ) == (6, 1)
