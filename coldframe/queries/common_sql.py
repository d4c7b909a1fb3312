"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The SQL is deliberately simple: it uses whole-series windows, range joins and row-by-row recursion where the Spark code
uses time slicing, salting and iteration. Output timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from coldframe.domain import CHANNELS
from coldframe.queries.common import AS_OF

NOW = f"TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}'"
CHANNEL_LIST = ", ".join(CHANNELS)
IS_COMPLETE = " AND ".join(f"{channel} IS NOT NULL" for channel in CHANNELS)


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def seconds(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def trimmed(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def code(expr: str) -> str:
    return f"upper({trimmed(expr)})"


def crop(expr: str) -> str:
    return f"coalesce(nullif(lower({trimmed(expr)}), ''), 'unknown')"


def number(expr: str, sql_type: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    is_finite = f"isfinite(try_cast({expr} AS DOUBLE))"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {is_finite} THEN try_cast({expr} AS {sql_type}) END"


def parse_timestamp(expr: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    offset_pattern = r"(Z|[+-]\d\d(:?\d\d)?)"
    with_offset = f"""CASE WHEN regexp_full_match({expr}, '{timestamp_pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{timestamp_pattern}{offset_pattern}') THEN {expr} END"""
    return utc(f"try_cast({with_offset} AS TIMESTAMPTZ)")


def strict_json(expr: str) -> str:
    """Build a JSON cast that yields null for invalid input. DuckDB's own accepts trailing commas, NaN and Infinity."""
    strings_masked = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({strings_masked}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN NOT {is_nonstandard} THEN try_cast({expr} AS JSON) END"


def within_last_minutes(minutes: int) -> str:
    return f"ts BETWEEN {NOW} - INTERVAL {minutes} MINUTE AND {NOW}"


# All readings, enriched with sensor registry metadata.
READINGS = f"""readings AS (
    SELECT l.id, l.sensor_id, l.valor, {utc("l.timestamp_leitura")} AS ts, {utc("l.created_at")} AS stored_at,
        time_bucket(INTERVAL 30 SECOND, ts) AS bucket_ts, s.estufa_id, s.codigo_sensor, s.intervalo_leitura_segundos,
        CASE WHEN t.codigo IN {CHANNELS} THEN t.codigo END AS channel, t.valor_min, t.valor_max, l.raw_data
    FROM leituras l
    LEFT JOIN sensores s ON s.id = l.sensor_id
    LEFT JOIN tipos_sensores t ON t.id = s.tipo_sensor_id
)"""

# Each greenhouse's readings in its shortest non-empty trailing window (1, 6 or 24 hours).
RECENT = f"""recent AS (
    SELECT *, min(CASE WHEN {within_last_minutes(60)} THEN 60 WHEN {within_last_minutes(360)} THEN 360 ELSE 1440 END)
        OVER (PARTITION BY estufa_id) AS window_minutes
    FROM readings WHERE {within_last_minutes(1440)}
    QUALIFY ts >= {NOW} - to_minutes(window_minutes)
)"""


def aligned(name: str, source: str) -> str:
    """Build two CTEs from the readings in ``source``: ``<name>_buckets`` (unfilled) and ``<name>`` (forward-filled)."""
    pivot_cols = ", ".join(
        f"(last(valor ORDER BY ts, id) FILTER (channel = '{c}'))::DOUBLE AS {c}"
        for c in CHANNELS
    )
    filled_cols = ", ".join(
        f"last_value({c} IGNORE NULLS) OVER reach AS {c}" for c in CHANNELS
    )
    return f"""{name}_buckets AS (SELECT estufa_id, bucket_ts, {pivot_cols} FROM {source} GROUP BY estufa_id, bucket_ts),
{name} AS (
    SELECT estufa_id, bucket_ts, {filled_cols} FROM {name}_buckets
    WINDOW reach AS (PARTITION BY estufa_id ORDER BY bucket_ts ROWS 10 PRECEDING)
)"""


HISTORY = aligned("history", "readings WHERE channel IS NOT NULL")
LAST_DAY = aligned(
    "last_day", f"readings WHERE channel IS NOT NULL AND {within_last_minutes(1440)}"
)

LAST_COMPLETE = f"""{aligned("half_hour", f"readings WHERE channel IS NOT NULL AND {within_last_minutes(30)}")},
last_complete AS (
    SELECT * FROM half_hour WHERE {IS_COMPLETE} QUALIFY bucket_ts = max(bucket_ts) OVER (PARTITION BY estufa_id)
)"""

MONITOR_FRAME = f"""{RECENT},
{aligned("recent_rows", "recent WHERE estufa_id IS NOT NULL")},
frame AS (SELECT * FROM recent_rows JOIN (SELECT DISTINCT estufa_id, window_minutes FROM recent) USING (estufa_id)),
frame_end AS (SELECT * FROM frame QUALIFY bucket_ts = max(bucket_ts) OVER (PARTITION BY estufa_id))"""
