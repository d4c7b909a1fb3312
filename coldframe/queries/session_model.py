"""Per-session cache of the saved model used by the scoring queries.

Jobs receive a model location, but queries receive only a data directory, so they load the model this session last
trained on that directory. If there is none, or the tables have changed since, a new model is trained and saved first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from coldframe.domain import TRAINING_MINUTES, TrailingWindow
from coldframe.ml.model import save_model
from coldframe.plans import views
from coldframe.plans.training import TrainingResult, fit_irrigation_model
from coldframe.sources.catalog import CHANNEL_MAP, READINGS, SENSOR_TYPES, SENSORS
from coldframe.sources.files import Location
from coldframe.sources.scratch import materialize, new_scratch_location
from coldframe.sources.store import Store

_model_cache: dict[tuple, Location] = {}


def _cache_key(spark: SparkSession, data_dir: str, as_of: datetime) -> tuple:
    store = Store(spark, data_dir)
    table_states = [
        store.table(spec).state()
        for spec in (READINGS, SENSORS, SENSOR_TYPES, CHANNEL_MAP)
    ]
    return spark.sparkContext.applicationId, str(data_dir), as_of, *table_states


def fit_last_day(spark: SparkSession, data_dir: str, as_of: datetime) -> TrainingResult:
    """Fit the same random forest as the training job, without writing reports."""
    aligned = views.aligned(
        Store(spark, data_dir), TrailingWindow(as_of, TRAINING_MINUTES)
    )
    return fit_irrigation_model(materialize(aligned))


def cache_model_location(
    spark: SparkSession, data_dir: str, as_of: datetime, model_location: Location
) -> None:
    _model_cache[_cache_key(spark, data_dir, as_of)] = model_location


def get_model_location(spark: SparkSession, data_dir: str, as_of: datetime) -> Location:
    """Return the location of the model for the 24 hours up to ``as_of``, training and saving it on a cache miss."""
    model_location = _model_cache.get(_cache_key(spark, data_dir, as_of))
    if model_location is None or not model_location.exists():
        model_location = new_scratch_location(spark)
        save_model(fit_last_day(spark, data_dir, as_of).model, model_location)
        cache_model_location(spark, data_dir, as_of, model_location)
    return model_location
