"""SparkSession setup and concurrent execution of independent actions."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The only setting that affects results: allow duplicate keys in JSON objects, keeping the last value.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_TUNING_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no min/max statistics, so time filters couldn't skip data within a daily partition.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("coldframe").config(
        map={**_TUNING_CONF, **_REQUIRED_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session."""
    for name, value in _REQUIRED_CONF.items():
        spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent actions concurrently so short stages don't leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
