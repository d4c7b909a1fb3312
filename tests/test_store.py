"""Test table operations, commits, maintenance, and JDBC import and export."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from coldframe.domain import TrailingWindow
from coldframe.plans import alerts, storage
from coldframe.plans.writes import get_max_id, insert
from coldframe.queries.common import AS_OF
from coldframe.sources import table as tables
from coldframe.sources.catalog import ALERTS, READINGS, SENSORS, TableSpec, fields
from coldframe.sources.commits import get_latest_version
from coldframe.sources.files import Location
from coldframe.sources.jdbc import Database
from coldframe.sources.scratch import materialize, new_scratch_location, scratch_scope
from coldframe.sources.store import Store
from coldframe.sources.table import MissingTableError
from tests.builders import NOW, ago, write_store, write_tables
from tests.compare import assert_same_rows
from tests.conftest import Stopped

PAIRS = TableSpec("pairs", fields(id="bigint", value="string"), key=("id",))


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, PAIRS.ddl)


@pytest.fixture
def source(spark, tmp_path) -> Store:
    timestamps = [
        ago(days=400),
        ago(days=365, microseconds=1),
        ago(days=365),
        ago(days=3),
        NOW,
    ]
    return Store(
        spark, write_store(tmp_path / "source", *[("luz", ts, -1) for ts in timestamps])
    )


def test_append_upsert_and_replace(spark, tmp_path, pairs):
    table = Store(spark, tmp_path / "odd name [1]").table(PAIRS)
    with pytest.raises(MissingTableError, match="pairs"):
        table.read()

    table.append(pairs((1, "a"), (2, "b"), (3, "c")))
    table.upsert(
        pairs((2, "B"), (3, "gone"), (4, "d")).withColumn("withdrawn", F.col("id") == 3)
    )
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (4, "d")])
    assert not table.obsolete_folders()

    table.compact()
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (4, "d")])
    assert len(table.obsolete_folders()) == 2

    table.replace(pairs((9, "z")))
    assert_same_rows(table.read(), [(9, "z")])


def test_compaction_limits_files_read_and_preserves_late_changes(
    spark, tmp_path, monkeypatch
):
    """With a compaction threshold of 2, 15 commits reach the depth that would otherwise take 4,095."""
    monkeypatch.setattr(tables, "_FOLD_AT", 2)
    spec = TableSpec(
        "notes",
        fields(id="bigint", at="timestamp", turn="int"),
        key=("id",),
        day_of="at",
    )
    table = Store(spark, tmp_path).table(spec)
    expected = {}
    for i in range(16):
        key = 9 if i == 3 else i % 5
        is_deleted = i in (12, 14)
        ts_expr = f"timestamp_seconds({0 if key == 9 else 90_000})"
        exprs = (
            f"{key}L AS id",
            f"{ts_expr} AS at",
            f"{i} AS turn",
            f"{is_deleted} AS withdrawn",
        )
        table.upsert(spark.range(1, numPartitions=1).selectExpr(*exprs))
        expected[key] = None if is_deleted else i
        assert len(table.read(["1970-01-02"]).inputFiles()) <= 4
    monkeypatch.setattr(
        Location,
        "glob",
        lambda *_: pytest.fail("a read must not list the table's past"),
    )
    assert_same_rows(
        table.read().select("id", "turn"),
        [row for row in expected.items() if row[1] is not None],
    )


def test_latest_version_lookup_uses_few_existence_checks(spark, tmp_path, monkeypatch):
    location = Location(spark, str(tmp_path))
    original_exists = Location.exists
    probes = []
    (tmp_path / "_versions").mkdir()
    monkeypatch.setattr(
        Location, "exists", lambda loc: probes.append(loc) or original_exists(loc)
    )
    for version in range(1, 701):
        (tmp_path / "_versions" / f"{version:010d}.json").write_text(
            f'{{"number": {version}}}'
        )
        if version in (1, 2, 3, 255, 256, 257, 700):
            probes.clear()
            assert get_latest_version(location).number == version
            assert len(probes) <= 20


def test_incomplete_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = Store(spark, tmp_path).table(PAIRS)
    table.replace(pairs((1, "old")))
    no_marker_writer = pairs((1, "new")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "pairs" / "commit=0000000002-replace"))
    assert_same_rows(table.read(), [(1, "old")])

    table.append(pairs((2, "next")))
    assert_same_rows(table.read(), [(1, "old"), (2, "next")])
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "commit=0000000002-replace"
    ]


def test_branch_reads_parent_store_without_modifying_it(spark, tmp_path, pairs):
    store = Store(spark, tmp_path)
    store.table(PAIRS).append(pairs((1, "a"), (2, "b")))
    branch = store.branch()
    branch.table(PAIRS).upsert(pairs((2, "B")))
    assert_same_rows(branch.read(PAIRS), [(1, "a"), (2, "B")])
    assert_same_rows(store.read(PAIRS), [(1, "a"), (2, "b")])
    assert not store.branch(without=[PAIRS]).table(PAIRS).exists()


def test_new_ids_follow_both_inserted_and_copied_rows(spark, tmp_path, pairs):
    table = Store(spark, tmp_path).table(PAIRS)
    assert get_max_id(table) == 0
    values_df = spark.createDataFrame([(2, "b"), (1, "a")], "place int, value string")
    insert(values_df, table, ["place"])
    table.append(pairs((50, "copied")))
    insert(values_df, table, ["place"])
    assert_same_rows(
        table.read(), [(1, "a"), (2, "b"), (50, "copied"), (51, "a"), (52, "b")]
    )
    table.replace(pairs((1, "a")))
    assert get_max_id(table) == 52


def test_copy_adds_only_missing_rows_and_windowed_reads_prune_partitions(
    spark, tmp_path, source
):
    store = Store(spark, tmp_path / "store")
    readings_df = source.read(READINGS)
    storage.copy_rows(store, readings_df.filter("id IN (2, 5)"))
    storage.copy_rows(store, readings_df)
    assert_same_rows(storage.copy_rows(store, readings_df), readings_df)
    corrected_df = readings_df.withColumn("valor", F.expr("if(id = 5, 2, valor)"))
    assert storage.find_unreconciled_days(corrected_df, store.read(READINGS)).select(
        "min_id"
    ).collect() == [(5,)]

    partitions = {
        path.name for path in (tmp_path / "store" / "leituras").glob("*/day=*")
    }
    assert partitions == {
        "day=2024-05-14",
        "day=2024-06-18",
        "day=2025-06-15",
        "day=2025-06-18",
    }
    # Corrupt the older files so that the read fails unless their partitions are pruned.
    for path in (tmp_path / "store").glob("leituras/*/day=2024-*/*.parquet"):
        path.write_bytes(b"not parquet")
    assert store.read(READINGS, TrailingWindow(AS_OF, 60)).select("id").collect() == [
        (5,)
    ]


def test_expiry_retains_cutoff_row_and_rewrites_only_its_partition(
    spark, tmp_path, source
):
    store = Store(spark, tmp_path / "store")
    storage.copy_rows(store, source.read(READINGS))
    retained_df = source.read(READINGS).filter("id >= 3")

    assert storage.expire_readings(store, AS_OF).collect() == [
        (105, 2, 3, ago(days=365))
    ]
    assert_same_rows(store.read(READINGS), retained_df)
    assert [
        path.name for path in (tmp_path / "store").glob("leituras/*trim*/day=*")
    ] == ["day=2024-06-18"]
    obsolete_paths = store.table(READINGS).obsolete_folders()
    assert [Path(path).name for path in obsolete_paths] == [
        "day=2024-05-14",
        "day=2024-06-18",
    ]

    assert storage.expire_readings(store, AS_OF).collect() == [
        (105, 0, 3, ago(days=365))
    ]
    assert_same_rows(store.read(READINGS), retained_df)
    assert storage.expire_readings(store, AS_OF, days=1).collect() == [(105, 2, 1, NOW)]


def test_expiry_of_exported_table_writes_only_retained_rows(source):
    branch = source.branch()
    storage.expire_readings(branch, AS_OF)
    assert_same_rows(branch.read(READINGS), source.read(READINGS).filter("id >= 3"))


def test_nightly_maintenance_backs_up_first_and_leaves_no_orphaned_alerts(
    source, monkeypatch, stop_before_writing
):
    store = source.branch()
    backups = store.location / "backups"
    readings_df = source.read(READINGS)
    alerts_df = alerts.raise_range_alerts(store)
    stop_before_writing("alertas")
    with pytest.raises(Stopped):
        storage.nightly_maintenance(store, backups, AS_OF)
    assert store.read(READINGS).count() == store.read(ALERTS).count() == 5

    def raise_stopped(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(tables.Table, "drop_before", raise_stopped)
        storage.nightly_maintenance(store, backups, AS_OF)
    assert_same_rows(store.read(ALERTS), alerts_df.filter("leitura_id >= 3"))

    for _ in range(2):
        report_df = (
            storage.nightly_maintenance(store, backups, AS_OF)
            .groupBy("table_name")
            .sum("n_kept", "n_removed")
        )
        assert_same_rows(report_df, [("alertas", 3, 2), ("leituras", 3, 2)])
    assert_same_rows(store.read(READINGS), readings_df.filter("id >= 3"))

    storage.restore(store, storage.get_backup_store(backups, AS_OF))
    assert_same_rows(store.read(READINGS), readings_df)
    assert_same_rows(store.read(ALERTS), alerts_df)


def test_nightly_maintenance_does_not_shuffle_or_sort_readings_grouped_by_day(
    spark, source, monkeypatch
):
    store = source.branch()
    original_save = DataFrameWriter.save
    plans = []

    def capture_plan(writer, path):
        if "/leituras/" in path:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan)
    storage.nightly_maintenance(store, store.location / "backups", AS_OF)
    assert len(plans) == 2 and not any(
        "Exchange" in plan or "Sort" in plan for plan in plans
    )
    assert store.table(READINGS).days() == ["2024-06-18", "2025-06-15", "2025-06-18"]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_overlapping_copies_restore_session_config(spark):
    first = tables._enable_concurrent_writers(spark)
    second = tables._enable_concurrent_writers(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "16"
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_copy_of_unclustered_rows_writes_one_file_per_day(spark, tmp_path):
    spec = TableSpec("notes", fields(id="bigint", at="timestamp"), day_of="at")
    unclustered_df = spark.range(400, numPartitions=10).selectExpr(
        "id", "timestamp_seconds(id % 40 * 86400) AS at"
    )
    copied_df = storage.copy_rows(Store(spark, tmp_path), unclustered_df, spec)
    assert_same_rows(copied_df, unclustered_df)
    assert len(copied_df.inputFiles()) == 40


def test_alert_referenced_by_control_action_blocks_expiry(source):
    write_tables(Path(source.location.path), acoes_controle=[{"id": 1, "alerta_id": 1}])
    alerts.raise_range_alerts(source)
    with pytest.raises(ValueError, match="acoes_controle"):
        storage.expire_readings(source, AS_OF)
    assert source.read(READINGS).count() == source.read(ALERTS).count() == 5


def test_scratch_scope_removes_only_its_own_directory(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(3)))
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert new_scratch_location(configured_session).path.startswith("/shared/")


def test_jdbc_round_trip_preserves_rows(spark, tmp_path, source):
    """Use an in-memory Derby database embedded in the Spark JVM."""
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in (
        """CREATE TABLE leituras (id INT PRIMARY KEY, sensor_id INT, valor DECIMAL(10,4), timestamp_leitura TIMESTAMP,
            qualidade_sinal INT, status_leitura CLOB, raw_data CLOB, created_at TIMESTAMP)""",
        "CREATE TABLE sensores (id INT, codigo_sesnor VARCHAR(50))",
        "INSERT INTO sensores VALUES (7, 'LUZ-1')",
    ):
        connection.createStatement().execute(statement)
    connection.close()
    database = Database(url, connections=2)

    assert database.read(spark, READINGS).isEmpty()
    storage.export_rows(source, database)
    storage.export_rows(source, database)
    copied_df = storage.copy_rows(
        Store(spark, tmp_path / "copy"), database.read(spark, READINGS)
    )
    assert_same_rows(copied_df, source.read(READINGS))
    for bounds, expected_ids in (
        ({"window": TrailingWindow(AS_OF, 60)}, [5]),
        ({"after_id": 3}, [4, 5]),
    ):
        filtered_df = database.read(spark, READINGS, **bounds)
        assert sorted(row.id for row in filtered_df.collect()) == expected_ids
        assert (
            "*GreaterThan"
            in filtered_df._jdf.queryExecution().executedPlan().toString()
        )
    assert database.read(spark, SENSORS).select(
        "id", "codigo_sensor", "status"
    ).collect() == [(7, "LUZ-1", "ativo")]
