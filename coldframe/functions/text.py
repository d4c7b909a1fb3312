"""Strict parsing of strings from devices and exports. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept '1d', 'NaN' or a date without a time, so validate the format before casting.
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_PLAIN_NUMBER = r"\A-?\d{1,9}(?:\.\d{1,20})?\z"
_DATE_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a sensor or type code so that comparisons ignore padding and case."""
    return F.upper(trim(code))


def normalize_crop_name(crop: Column | str) -> Column:
    """Trim and lowercase a crop name, defaulting to 'unknown' if it is null or blank."""
    return F.coalesce(F.nullif(F.lower(trim(crop)), F.lit("")), F.lit("unknown"))


def normalize_decimal_separator(text: Column | str) -> Column:
    """Trim a numeric string and replace the decimal comma with a point."""
    return F.replace(trim(text), F.lit(","), F.lit("."))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_reading_value(text: Column) -> Column:
    """Parse a numeric string directly to the store's decimal(10,4) type, rounding half away from zero."""
    magnitude = F.abs(text.try_cast("double"))
    # Check extreme magnitudes in floating point: rescaling '1e-999999999' as a decimal would take minutes.
    bounded_text = F.when(magnitude < 1e-5, "0").when(magnitude < 1e7, text)
    return (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .when(text.rlike(_NUMBER), bounded_text)
        .try_cast("decimal(10,4)")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with seconds. Assume UTC if there is no offset, regardless of the session time zone."""
    zoned_text = F.when(text.rlike(rf"{_DATE_TIME}\z"), F.concat(text, F.lit("Z")))
    return zoned_text.when(text.rlike(rf"{_DATE_TIME}{_ZONE}\z"), text).try_cast(
        "timestamp"
    )
