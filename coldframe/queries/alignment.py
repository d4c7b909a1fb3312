"""Queries that extract, bucket and align stored readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from coldframe.domain import PREDICTION_MINUTES, TRAINING_MINUTES, Grid, TrailingWindow
from coldframe.operators import align
from coldframe.operators.registry import attach_sensor_code
from coldframe.plans import alignment, views
from coldframe.queries.common import AS_OF, create_scratch_store
from coldframe.sources.catalog import READINGS, SENSORS
from coldframe.sources.store import Store

LAST_REFRESH = AS_OF - timedelta(hours=1)


def extract_readings_window(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    minutes: int = TRAINING_MINUTES,
) -> DataFrame:
    """Return the readings in a trailing window with their greenhouse and sensor code."""
    store = Store(spark, data_dir)
    readings_df = attach_sensor_code(
        store.read(READINGS, TrailingWindow(as_of, minutes)), store.read(SENSORS)
    )
    return readings_df.selectExpr(
        "id",
        "estufa_id",
        "codigo_sensor",
        "double(valor) AS valor",
        "timestamp_leitura",
    )


def bucket_last(spark: SparkSession, data_dir: str, grid: Grid = Grid()) -> DataFrame:
    """Downsample each sensor's history to its last value per bucket."""
    return align.bucket_last(Store(spark, data_dir).read(READINGS), grid)


def align_readings(
    spark: SparkSession, data_dir: str, grid: Grid = Grid()
) -> DataFrame:
    """Write and return the full history as one forward-filled row per greenhouse and non-empty bucket."""
    return alignment.build_aligned_table(create_scratch_store(spark, data_dir), grid)


def refresh_aligned_table(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Build the aligned table as of ``last_refresh``, refresh it incrementally and return the changed rows."""
    store = create_scratch_store(spark, data_dir)
    alignment.refresh_aligned_table(store, until=last_refresh)
    return alignment.refresh_aligned_table(store, after=last_refresh)


def latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings for each sensor, including ties."""
    return align.latest_per_sensor(Store(spark, data_dir).read(READINGS))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of every channel for each greenhouse, regardless of age."""
    return views.latest_snapshot(Store(spark, data_dir))


def last_complete_row(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    minutes: int = PREDICTION_MINUTES,
) -> DataFrame:
    """Return each greenhouse's latest aligned row in the trailing window with all six channels non-null."""
    return align.get_last_complete_row(
        views.aligned(Store(spark, data_dir), TrailingWindow(as_of, minutes))
    )
