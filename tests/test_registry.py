"""Tests for registry loading and the store's integrity constraints."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from coldframe.operators import integrity
from coldframe.operators.loading import resolve_claims
from coldframe.plans import registry
from coldframe.sources import catalog
from coldframe.sources.catalog import (
    GREENHOUSES,
    SENSORS,
    STAGED_GREENHOUSES,
    STAGED_SENSORS,
)
from coldframe.sources.store import Store
from tests.builders import write_store
from tests.compare import assert_same_rows
from tests.conftest import Stopped

_random = Random(5)
KEY_CONFLICT_CASES = {
    "a loser blocks nothing": [(1, "A"), (1, "B"), (2, "B")],
    "one long chain": [(i // 2, f"c{(i + 1) // 2}") for i in range(400)],
    "many chains": [
        (100 * chain + i // 2, f"{chain}-{(i + 1) // 2}")
        for i in range(9)
        for chain in range(60)
    ],
    "one id wanted by a third": [
        (0 if i % 3 else i, f"c{_random.randrange(90)}") for i in range(400)
    ],
    "a dense tangle": [
        (_random.randrange(40), f"c{_random.randrange(40)}") for _ in range(400)
    ],
}


@pytest.mark.parametrize("claims", KEY_CONFLICT_CASES.values(), ids=KEY_CONFLICT_CASES)
def test_key_conflict_resolution_matches_sequential_inserts(spark, claims):
    rows = [(seq, *keys) for seq, keys in enumerate(claims)]
    expected = []
    for seq, row_id, code in rows:
        if all(
            row_id != existing_id and code != existing_code
            for _, existing_id, existing_code in expected
        ):
            expected.append((seq, row_id, code))
    staged = spark.createDataFrame(rows[::-1], "seq long, id long, code string")
    assert_same_rows(resolve_claims(staged, replay_rows=150), expected)


def test_independent_conflict_chains_are_resolved_in_multiple_tasks(spark):
    staged = spark.createDataFrame(
        [(seq, *keys) for seq, keys in enumerate(KEY_CONFLICT_CASES["many chains"])],
        "seq long, id long, code string",
    )
    tasks_per_pass = Counter(
        path.rpartition("/")[0] for path in resolve_claims(staged).inputFiles()
    )
    assert len(tasks_per_pass) == 2 and max(tasks_per_pass.values()) >= 4


def _load_registry(store: Store):
    return registry.load_registry(
        store, store.read(STAGED_GREENHOUSES), store.read(STAGED_SENSORS)
    )


def test_registry_load_is_idempotent_after_interruption(
    spark, unruly_fleet, stop_before_writing
):
    baseline_store = Store(spark, unruly_fleet).branch()
    retried_store = Store(spark, unruly_fleet).branch()
    outcomes = _load_registry(baseline_store)
    stop_before_writing("sensores")
    with pytest.raises(Stopped):
        _load_registry(retried_store)
    _load_registry(retried_store)
    assert _load_registry(retried_store).filter("outcome = 'inserted'").isEmpty()

    for spec, rejected_spec in (
        (GREENHOUSES, registry.REJECTED_GREENHOUSES),
        (SENSORS, registry.REJECTED_SENSORS),
    ):
        assert baseline_store.read(spec).columns == spec.columns
        assert_same_rows(retried_store.read(spec), baseline_store.read(spec))
        not_inserted = outcomes.filter(
            f"target = '{spec.name}' AND outcome IN ('refused', 'skipped')"
        )
        rejected = baseline_store.read(rejected_spec).selectExpr(
            "seq", "if(size(reasons) > 0, 'refused', 'skipped')"
        )
        assert_same_rows(rejected, not_inserted.select("seq", "outcome"))


def test_initial_load_creates_missing_tables(spark, unruly_fleet):
    store = Store(spark, unruly_fleet).branch(without=[GREENHOUSES, SENSORS])
    inserted = _load_registry(store).filter("outcome = 'inserted'")
    for spec in (GREENHOUSES, SENSORS):
        assert_same_rows(
            store.read(spec).select("id"),
            inserted.filter(inserted.target == spec.name).select("id"),
        )


def test_catalog_is_complete():
    assert len(catalog.STORE_TABLES) == 10
    assert len(catalog.FOREIGN_KEYS) == 9
    assert {key.parent for key in catalog.FOREIGN_KEYS} <= set(catalog.STORE_TABLES)


@pytest.mark.parametrize(
    "spec", catalog.STORE_TABLES.values(), ids=catalog.STORE_TABLES
)
def test_every_table_can_be_conformed_to_schema_and_validated(spark, spec):
    conformed = integrity.conform_to_schema(spark.range(1), spec)
    assert conformed.dtypes == [(field.name, field.type) for field in spec.fields]
    assert list(conformed.first())[1:] == [field.default for field in spec.fields[1:]]
    expected_violations = [
        (spec.name, 0, field.name, "not_null")
        for field in spec.fields[1:]
        if field.required
    ]
    assert_same_rows(
        integrity.check_columns(conformed, spec.name, spec.fields, "id"),
        expected_violations,
    )


def test_defaults_apply_only_to_missing_columns(spark):
    for code_col in ("codigo_sensor", "codigo_sesnor"):
        staged = spark.createDataFrame(
            [("A", None)], f"{code_col} string, status string"
        )
        row = integrity.conform_to_schema(staged, SENSORS).first()
        assert (row.codigo_sensor, row.status, row.intervalo_leitura_segundos) == (
            "A",
            None,
            60,
        )


def test_log_table_foreign_keys_are_checked_when_table_exists(spark, tmp_path):
    maintenance_records = [{"id": 1, "sensor_id": 101}, {"id": 2, "sensor_id": 666}]
    tables = Store(
        spark, write_store(tmp_path, manutencoes=maintenance_records)
    ).present_tables()
    assert integrity.check_foreign_keys(tables).collect() == [
        ("manutencoes.sensor_id", 2, 666)
    ]
    blocked = integrity.check_restrict(tables).filter(
        "table_name = 'sensores' AND blocked"
    )
    assert blocked.collect() == [("sensores", 101, 1, True)]
