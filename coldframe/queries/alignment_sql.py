"""DuckDB reference SQL for the ``alignment`` queries."""

from coldframe.domain import CHANNELS
from coldframe.queries.common_sql import (
    CHANNEL_LIST,
    HISTORY,
    LAST_COMPLETE,
    NOW,
    READINGS,
    aligned,
    trimmed,
    within_last_minutes,
)

EXTRACT_READINGS_WINDOW = f"""WITH {READINGS}
SELECT id, estufa_id, coalesce({trimmed("codigo_sensor")}, 'sensor_' || sensor_id) AS codigo_sensor,
    valor::DOUBLE AS valor, ts AS timestamp_leitura
FROM readings WHERE {within_last_minutes(1440)}"""

BUCKET_LAST = f"""WITH {READINGS}
SELECT sensor_id, bucket_ts, valor, id AS leitura_id, ts AS observed_at,
    count(*) OVER (PARTITION BY sensor_id, bucket_ts) AS n_readings
FROM readings QUALIFY row_number() OVER (PARTITION BY sensor_id, bucket_ts ORDER BY ts DESC, id DESC) = 1"""

ALIGN_READINGS = f"WITH {READINGS}, {HISTORY} SELECT * FROM history"

_PREVIOUSLY_STORED_READINGS = f"readings WHERE channel IS NOT NULL AND (stored_at IS NULL OR stored_at <= {NOW} - INTERVAL 1 HOUR)"

REFRESH_ALIGNED_TABLE = f"""WITH {READINGS}, {HISTORY}, {aligned("earlier", _PREVIOUSLY_STORED_READINGS)}
SELECT estufa_id, bucket_ts, if(known, 'updated', 'inserted') AS change_type, {CHANNEL_LIST}
FROM (SELECT * FROM history EXCEPT SELECT * FROM earlier)
LEFT JOIN (SELECT estufa_id, bucket_ts, TRUE AS known FROM earlier) USING (estufa_id, bucket_ts)"""

LATEST_PER_SENSOR = f"""WITH {READINGS}
SELECT id, sensor_id, valor, ts AS timestamp_leitura FROM readings QUALIFY ts = max(ts) OVER (PARTITION BY sensor_id)"""

_LATEST = ", ".join(
    f"(last(valor ORDER BY ts, id) FILTER (channel = '{c}'))::DOUBLE AS {c}"
    for c in CHANNELS
)

LATEST_SNAPSHOT = f"""WITH {READINGS}
SELECT estufa_id, {_LATEST} FROM readings WHERE channel IS NOT NULL GROUP BY estufa_id"""

LAST_COMPLETE_ROW = f"WITH {READINGS}, {LAST_COMPLETE} SELECT * FROM last_complete"
