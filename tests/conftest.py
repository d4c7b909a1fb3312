from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from coldframe.session import build_session
from coldframe.sources.table import Table
from tests.builders import write_tables
from tests.unruly import generate_edge_case_tables

# Spark converts collected timestamps to the Python process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session with a half-hour UTC offset to expose hidden dependencies on the session time zone."""
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet(data_root) -> str:
    """Return the path to the 60-greenhouse dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_fleet(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def unruly_fleet(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("unruly"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(seed=1), ()),
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, as if every dimension table were too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


class Stopped(Exception):
    """Raised to simulate a job failure."""


@pytest.fixture
def stop_before_writing(monkeypatch):
    """Return a function that takes a table name and makes only the next write to that table fail."""
    original_write = Table._write
    tables_to_fail = set()

    def write_or_fail(table, *args):
        if table.spec.name in tables_to_fail:
            tables_to_fail.remove(table.spec.name)
            raise Stopped(table.spec.name)
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", write_or_fail)
    return tables_to_fail.add
