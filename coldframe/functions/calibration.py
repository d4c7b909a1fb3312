"""Calibration curves that convert 12-bit ADC counts to physical units. Null inputs return null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_SCALE = 4095


def is_valid_count(count: Column) -> Column:
    return count.between(0, FULL_SCALE)


def _scale_adc_count(count: Column, low: int, high: int) -> Column:
    """Scale an ADC count linearly to ``low..high``, truncating toward zero to match the devices' integer division."""
    return (
        F.call_function("div", count.cast("long") * (high - low), F.lit(FULL_SCALE))
        + low
    ).cast("double")


def _clamp(value: Column, low: float, high: float) -> Column:
    # least() and greatest() skip nulls, which would turn a missing moisture reading into 0 and trigger irrigation.
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def air_temperature(count: Column) -> Column:
    return _clamp(_scale_adc_count(count, 15, 40), 15, 40)


def air_humidity(count: Column) -> Column:
    return _clamp(_scale_adc_count(count, 20, 90), 20, 90)


def soil_temperature(count: Column) -> Column:
    """Convert to Celsius at 10 mV per degree on a 3.3 V scale.

    Readings above 50 degrees are damped, so the curve drops after count 620.
    """
    degrees = count / FULL_SCALE * 330
    return _clamp(
        F.when(degrees > 50, 20 + 0.3 * (degrees - 50)).otherwise(degrees), 15, 35
    )


def percent(count: Column) -> Column:
    return _clamp(count / FULL_SCALE * 100, 0, 100)


def co2_ppm(count: Column) -> Column:
    return _scale_adc_count(count, 350, 2000)


CALIBRATION_CURVES: dict[str, Callable[[Column], Column]] = {
    "temp_ar": air_temperature,
    "umid_ar": air_humidity,
    "temp_solo": soil_temperature,
    "umid_solo": percent,
    "luz": percent,
    "co2": co2_ppm,
}
