"""The soil moisture threshold rule, used for alerts, training labels and as the baseline for every model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldframe.domain import FEATURES, SOIL_THRESHOLD


def needs_water(moisture_col: str, threshold: float = SOIL_THRESHOLD) -> Column:
    """Return 1 if soil moisture is strictly below the threshold, 0 if not, or null if moisture is null."""
    return (F.col(moisture_col) < threshold).cast("int")


def soil_status(moisture_col: str, threshold: float = SOIL_THRESHOLD) -> Column:
    """Return 'low' if soil moisture is below the threshold, 'ok' if not, or null if moisture is null."""
    is_dry = F.col(moisture_col) < threshold
    return F.when(is_dry, "low").when(~is_dry, "ok")


def soil_message(moisture_col: str, threshold: float = SOIL_THRESHOLD) -> Column:
    is_dry = F.col(moisture_col) < threshold
    low_message = F.format_string(
        f"Soil moisture of %.1f%% is below {threshold:g}%%: irrigate", moisture_col
    )
    ok_message = F.format_string(
        f"Soil moisture of %.1f%% is at or above {threshold:g}%%", moisture_col
    )
    return F.when(is_dry, low_message).when(~is_dry, ok_message)


def missing_features(features: Sequence[str] = FEATURES) -> Column:
    """Return the names of a row's null features, in model feature order."""
    return F.array_compact(
        F.array(*[F.when(F.isnull(feature), feature) for feature in features])
    )


def confidence(probability_col: str) -> Column:
    """Return the probability of the more likely class in a binary prediction."""
    return F.greatest(probability_col, 1 - F.col(probability_col))
