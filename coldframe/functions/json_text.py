"""Strict JSON parsing into variants, which distinguish between 12, "12", null and a missing key."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OBJECT = "map<string,variant>"
# Randomly generated per process to avoid collisions with input data.
_MARKER = f"~{secrets.token_hex(8)}~"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SMALL_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_SMALL_INTEGER})*+)({_NUMBER})(?=\s*+[,\]}}])'
)


def preserve_number_literals(text: Column | str) -> Column:
    """Rewrite JSON text so that parsing preserves numeric literals exactly. The result is valid iff the input is.

    Parsers convert numbers to doubles, so all numbers except small integers are encoded as marker-delimited strings.
    ``as_text``, ``as_json`` and ``strip_number_markers`` restore the original literals.
    """
    return F.regexp_replace(text, _UP_TO_NEXT_NUMBER, f'$1"{_MARKER}$2{_MARKER}"')


def strip_number_markers(text: Column) -> Column:
    for marker in (f'"{_MARKER}', f'{_MARKER}"', _MARKER):
        text = F.replace(text, F.lit(marker))
    return text


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str = "document"
) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``, which is null unless the input is exactly one JSON value.

    Spark's parser ignores trailing content after the first value, so the input is wrapped in an array whose second
    element must be the marker. The single-element ``explode`` stops downstream filters from re-evaluating the parse.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), input_col, F.lit(f',"{_MARKER}"]')))
    is_single_value = F.try_variant_get("_wrapped", "$[1]", "string") == _MARKER
    parsed_df = df.withColumn("_wrapped", F.explode(F.array(wrapped)))
    return parsed_df.withColumn(
        output_col,
        F.when(is_single_value, F.try_variant_get("_wrapped", "$[0]", "variant")),
    ).drop("_wrapped")


def as_object(value: Column | str) -> Column:
    """Convert a JSON object to a map of variants. Return null for any other value."""
    return F.try_variant_get(value, "$", _OBJECT)


def as_objects(value: Column | str) -> Column:
    """Convert a JSON array to an array of maps, with null for non-object elements. Return null for non-arrays."""
    return F.try_variant_get(value, "$", f"array<{_OBJECT}>")


def as_text(value: Column) -> Column:
    """Return the content of a JSON string, null for a JSON null, or the JSON text of any other value."""
    return strip_number_markers(value.try_cast("string"))


def as_json(value: Column) -> Column:
    """Serialize a value to JSON with object keys sorted."""
    return strip_number_markers(F.to_json(value))


def as_number(value: Column) -> Column:
    """Convert a JSON number to a double. Return null for any other value, including quoted numbers and booleans."""
    return as_json(value).try_cast("double")
