"""Tests that each query with a reference SQL implementation returns exactly the same result."""

from __future__ import annotations

import importlib
import json
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from coldframe.queries.index import all_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Disable automatic broadcast joins for unruly_fleet so that salted joins are also covered.
BROADCAST_LIMITS = {"fleet": "10MB", "unruly_fleet": "-1", "empty_fleet": "10MB"}


@pytest.fixture(scope="module", params=BROADCAST_LIMITS)
def results(spark, request) -> tuple[str, dict[str, Future]]:
    """Return the data directory and a future for each selected query's result.

    Queries run concurrently because planning dominates the runtime.
    """
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name: str) -> tuple[list[str], list]:
        result = QUERIES[name](spark, data_dir)
        return result.columns, result.collect()

    spark.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", BROADCAST_LIMITS[request.param]
    )
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in selected}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return data_dir, futures


def _normalize_json(columns, rows):
    """Normalize JSON whitespace and escapes in ``raw_data``, preserving content and key order."""
    if "raw_data" not in columns:
        return rows
    index = columns.index("raw_data")
    return [
        (*row[:index], json.dumps(json.loads(row[index])), *row[index + 1 :])
        for row in rows
    ]


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, empty_fleet, name):
    data_dir, futures = results
    columns, rows = futures[name].result()
    expected_columns, expected = run_sql(data_dir, SQL_BY_QUERY[name])
    assert columns == expected_columns
    assert_same_rows(_normalize_json(columns, rows), _normalize_json(columns, expected))
    assert expected or data_dir == empty_fleet
