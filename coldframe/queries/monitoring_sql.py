"""DuckDB SQL equivalents of the ``monitoring`` queries."""

from coldframe.queries.common_sql import (
    CHANNEL_LIST,
    MONITOR_FRAME,
    LAST_COMPLETE,
    NOW,
    READINGS,
    RECENT,
    aligned,
    crop,
    trimmed,
    within_last_minutes,
)

FALLBACK_WINDOW = f"""WITH {READINGS}, {RECENT}
SELECT id, estufa_id, window_minutes, sensor_id, valor, ts AS timestamp_leitura FROM recent"""

ALIGN_ALL_SENSORS = f"""WITH {READINGS}, {RECENT},
cells AS (
    SELECT estufa_id, bucket_ts, coalesce(channel, {trimmed("codigo_sensor")}, 'sensor_' || sensor_id) AS series,
        last(valor ORDER BY ts, id)::DOUBLE AS valor
    FROM recent GROUP BY ALL
),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY estufa_id ORDER BY bucket_ts) AS row_no FROM cells)
SELECT r.estufa_id, r.bucket_ts, c.series, arg_max(c.valor, c.row_no) AS valor, max(c.bucket_ts) < r.bucket_ts AS filled
FROM (SELECT DISTINCT estufa_id, bucket_ts, row_no FROM numbered) r
JOIN numbered c ON c.estufa_id IS NOT DISTINCT FROM r.estufa_id AND c.row_no BETWEEN r.row_no - 10 AND r.row_no
GROUP BY r.estufa_id, r.bucket_ts, c.series"""

SOIL_ALERT = f"""WITH {READINGS}, {MONITOR_FRAME}
SELECT estufa_id, window_minutes, bucket_ts, umid_solo,
    CASE WHEN umid_solo < 30 THEN 'low' WHEN umid_solo >= 30 THEN 'ok' END AS status,
    'Soil moisture of ' || round(umid_solo::DECIMAL(12, 4), 1)
        || if(umid_solo < 30, '% is below 30%: irrigate', '% is at or above 30%') AS message
FROM frame_end"""

# Unpivot the monitoring frames to one row per bucket and channel, dropping channels with no readings.
FRAME_CELLS_CTE = f"""{MONITOR_FRAME},
frame_cells AS (
    SELECT * FROM frame UNPIVOT INCLUDE NULLS (valor FOR channel IN ({CHANNEL_LIST}))
    QUALIFY count(valor) OVER (PARTITION BY estufa_id, channel) > 0
)"""

KPI_SUMMARY = f"""WITH {READINGS}, {FRAME_CELLS_CTE}
SELECT estufa_id, channel, last(valor ORDER BY bucket_ts) AS latest, if(latest IS NULL, NULL, avg(valor)) AS mean,
    CASE channel[:4] WHEN 'temp' THEN '°C' WHEN 'umid' THEN '%' WHEN 'co2' THEN 'ppm' ELSE '' END AS unit
FROM frame_cells GROUP BY estufa_id, channel"""

CHART_SERIES = f"""WITH {READINGS}, {FRAME_CELLS_CTE}
SELECT estufa_id, channel, bucket_ts,
    row_number() OVER (PARTITION BY estufa_id, channel ORDER BY bucket_ts)::INT AS point_no, valor
FROM frame_cells WHERE channel IN ('umid_solo', 'temp_ar', 'umid_ar', 'luz')"""

TAIL_ROWS = f"""WITH {READINGS}, {aligned("whole_day", f"readings WHERE estufa_id IS NOT NULL AND {within_last_minutes(1440)}")}
SELECT estufa_id, bucket_ts, row_number() OVER (PARTITION BY estufa_id ORDER BY bucket_ts)::INT AS row_no,
    {CHANNEL_LIST}
FROM (SELECT * FROM whole_day QUALIFY row_number() OVER (PARTITION BY estufa_id ORDER BY bucket_ts DESC) <= 200)"""

IRRIGATION_PRIORITY = f"""WITH {READINGS}, {MONITOR_FRAME}
SELECT {crop("tipo_cultura")} AS crop,
    row_number() OVER (PARTITION BY crop ORDER BY umid_solo, estufa_id)::INT AS priority,
    estufa_id, nome, umid_solo, bucket_ts
FROM frame_end LEFT JOIN estufas ON id = estufa_id
WHERE umid_solo < 30 QUALIFY priority <= 10"""

COMPARE_LATEST_VIEWS = f"""WITH {READINGS}, {MONITOR_FRAME}, {LAST_COMPLETE},
newest AS (
    SELECT estufa_id, last(valor ORDER BY ts, id)::DOUBLE AS umid_solo
    FROM readings WHERE channel = 'umid_solo' GROUP BY estufa_id
)
SELECT estufa_id, n.umid_solo AS snapshot_moisture, f.umid_solo AS dashboard_moisture, c.umid_solo AS complete_moisture,
    list_count([n.umid_solo, f.umid_solo, c.umid_solo])::INT AS n_views,
    len([v FOR v IN [n.umid_solo, f.umid_solo, c.umid_solo] IF v < 30])::INT AS n_dry,
    n_dry > 0 AND n_dry < n_views AS disagree
FROM newest n LEFT JOIN frame_end f USING (estufa_id) LEFT JOIN last_complete c USING (estufa_id)"""

CHANNEL_COVERAGE = f"""WITH {READINGS},
houses AS (SELECT id AS estufa_id FROM estufas UNION SELECT estufa_id FROM sensores),
wanted AS (SELECT estufa_id, unnest(string_split('{CHANNEL_LIST}', ', ')) AS channel FROM houses),
feeds AS (
    SELECT s.id AS sensor_id, estufa_id, codigo AS channel
    FROM sensores s JOIN tipos_sensores t ON t.id = tipo_sensor_id
)
SELECT estufa_id, channel, count(DISTINCT sensor_id) AS n_sensors,
    count(DISTINCT sensor_id) FILTER ({within_last_minutes(30)}) AS n_reporting, max(ts) AS last_seen,
    CASE WHEN n_sensors = 0 THEN 'no_sensor' WHEN last_seen IS NULL THEN 'never_reported'
        WHEN n_reporting = 0 THEN 'silent' ELSE 'ok' END AS state
FROM wanted LEFT JOIN feeds USING (estufa_id, channel)
LEFT JOIN (SELECT sensor_id, ts FROM readings WHERE ts <= {NOW}) USING (sensor_id)
GROUP BY estufa_id, channel"""
