"""Shared query helpers: the default as-of timestamp and access to the data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from coldframe.sources.catalog import PERMITS, TableSpec
from coldframe.sources.store import Store, read_input

# Default as-of timestamp that queries treat as the current time.
AS_OF = datetime(2025, 6, 18, 15, tzinfo=timezone.utc)


def input_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_raw_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a raw input or load script located alongside the store's tables."""
    return read_input(spark, input_path(data_dir, spec), spec)


def read_optional_permits(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return Store(spark, data_dir).read_if_present(PERMITS)


def create_scratch_store(
    spark: SparkSession, data_dir: str, *excluded_tables: TableSpec
) -> Store:
    """Create a writable scratch branch of the store in ``data_dir``, excluding the given tables."""
    return Store(spark, data_dir).branch(without=excluded_tables)
