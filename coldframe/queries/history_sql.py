"""DuckDB reference SQL for the ``history`` queries that have exact results."""

from coldframe.queries.common_sql import (
    CHANNEL_LIST,
    HISTORY,
    NOW,
    READINGS,
    crop,
    seconds,
    trimmed,
    utc,
)

SOIL = """soil AS (
    SELECT estufa_id, bucket_ts, last(valor ORDER BY ts, id)::DOUBLE AS umid_solo
    FROM readings WHERE channel = 'umid_solo' GROUP BY ALL
),
soil_points AS (
    SELECT *, lag(umid_solo) OVER series AS previous, lead(bucket_ts) OVER series AS next_at
    FROM soil WINDOW series AS (PARTITION BY estufa_id ORDER BY bucket_ts)
)"""

DRY_SOIL_EPISODES = f"""WITH {READINGS}, {SOIL}
SELECT estufa_id, min(bucket_ts) AS started_at, max(bucket_ts) AS last_low_at,
    last(next_at ORDER BY bucket_ts) AS recovered_at, count(*) AS n_points, min(umid_solo) AS min_umid_solo
FROM (
    SELECT *, count(*) FILTER (umid_solo >= 30) OVER (PARTITION BY estufa_id ORDER BY bucket_ts) AS wet
    FROM soil_points
)
WHERE umid_solo < 30 GROUP BY estufa_id, wet"""

THRESHOLD_SWEEP = f"""WITH {READINGS}, {SOIL}
SELECT threshold::INT AS threshold, count(estufa_id) AS n_low, count(DISTINCT estufa_id) AS n_greenhouses,
    count(estufa_id) FILTER (previous IS NULL OR previous >= threshold) AS n_alerts
FROM range(5, 101) t(threshold) LEFT JOIN soil_points ON umid_solo < threshold
GROUP BY t.threshold"""

DAILY_KPI_ROLLUP = f"""WITH {READINGS}, {HISTORY},
cells AS (
    SELECT bucket_ts::DATE AS reading_date, channel, estufa_id, {crop("tipo_cultura")} AS crop, valor
    FROM (SELECT * FROM history UNPIVOT (valor FOR channel IN ({CHANNEL_LIST}))) LEFT JOIN estufas ON id = estufa_id
)
SELECT reading_date, channel,
    CASE WHEN estufa_id IS NOT NULL THEN 'greenhouse' WHEN crop IS NOT NULL THEN 'crop' ELSE 'fleet' END AS level,
    coalesce(estufa_id::VARCHAR, crop, 'all') AS group_name,
    count(*) AS n_values, avg(valor) AS mean_value, min(valor) AS min_value, max(valor) AS max_value
FROM cells GROUP BY reading_date, channel, GROUPING SETS ((estufa_id), (crop), ())"""

RANGE_ALERTS = f"""WITH {READINGS}
SELECT id AS leitura_id, sensor_id, ts AS timestamp_alerta, if(valor < valor_min, 'below', 'above') AS side,
    valor AS valor_lido, try_cast(valor_min AS DECIMAL(10, 4)) AS valor_esperado_min,
    try_cast(valor_max AS DECIMAL(10, 4)) AS valor_esperado_max,
    greatest(count(*) OVER (PARTITION BY sensor_id, date_trunc('hour', ts)) - 10, 0) AS n_suppressed
FROM readings WHERE valor < valor_min OR valor > valor_max
QUALIFY row_number() OVER (PARTITION BY sensor_id, date_trunc('hour', ts) ORDER BY ts, id) <= 10"""

CROP_RANGE_ALERTS = f"""WITH ranges AS (
    SELECT *, {crop("tipo_cultura")} AS crop, coalesce(nullif(lower({trimmed("periodo")}), ''), 'ambos') AS period,
        coalesce(nullif(replace(lower({trimmed("estacao")}), 'ã', 'a'), ''), 'todas') AS season
    FROM parametros_culturas WHERE valor_min_ideal <= valor_max_ideal
),
instants AS (
    SELECT l.id, sensor_id, estufa_id, tipo_sensor_id, {crop("tipo_cultura")} AS crop, valor,
        {utc("timestamp_leitura")} AS ts,
        hour(date_trunc('second', ts) + to_microseconds((coalesce(longitude, 0) * 240e6)::BIGINT)) AS solar_hour,
        if(solar_hour BETWEEN 6 AND 17, 'dia', 'noite') AS period,
        ['verao', 'outono', 'inverno', 'primavera'][(month(ts) + if(latitude > 0, 6, 0)) % 12 // 3 + 1] AS season
    FROM leituras l JOIN sensores s ON s.id = sensor_id JOIN estufas e ON e.id = estufa_id
    QUALIFY l.id = max(l.id) OVER (PARTITION BY sensor_id, timestamp_leitura)
),
judged AS (
    SELECT i.*, valor_min_ideal AS low, valor_max_ideal AS high,
        CASE WHEN valor < low THEN 'below' WHEN valor > high THEN 'above' ELSE 'inside' END AS side,
        valor NOT BETWEEN valor_min_critico AND valor_max_critico AS critical
    FROM instants i JOIN ranges r USING (crop, tipo_sensor_id)
    WHERE r.period IN ('ambos', i.period) AND r.season IN ('todas', i.season)
    QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY r.season = 'todas', r.period = 'ambos', r.id DESC) = 1
),
linked AS (
    SELECT *, lead(ts) OVER w AS next_at,
        row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, side ORDER BY ts) AS stretch
    FROM judged WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)
)
SELECT arg_min(id, ts) AS leitura_id, sensor_id, estufa_id, crop, side,
    if(bool_or(critical), 'critical', 'warning') AS severidade, arg_min(valor, ts) AS valor_lido,
    arg_min(low, ts) AS valor_esperado_min, arg_min(high, ts) AS valor_esperado_max,
    if(side = 'below', min(valor), max(valor)) AS worst_value, count(*) AS n_readings, min(ts) AS timestamp_alerta,
    last(next_at ORDER BY ts) AS timestamp_resolucao, if(timestamp_resolucao IS NULL, 'N', 'Y') AS resolvido,
    row_number() OVER (PARTITION BY sensor_id, date_trunc('hour', min(ts)) ORDER BY min(ts)) > 10 AS suppressed
FROM linked WHERE side <> 'inside' GROUP BY sensor_id, estufa_id, crop, side, stretch"""

DUPLICATE_READINGS = f"""WITH {READINGS}
SELECT sensor_id, ts AS timestamp_leitura, count(*) AS n_rows, count(DISTINCT valor) AS n_values, max(id) AS kept_id,
    arg_max(valor, id) AS kept_valor, max(valor) - min(valor) AS spread
FROM readings GROUP BY sensor_id, ts HAVING count(*) > 1"""

DATA_FRESHNESS = f"""WITH {READINGS}
SELECT e.id AS estufa_id, {NOW} AS as_of, max(ts) AS newest_ts, {seconds("max(ts)", NOW)} AS age_seconds,
    count(*) FILTER (ts > {NOW}) AS n_future, (SELECT max(ts) FROM readings) AS store_newest_ts
FROM estufas e LEFT JOIN readings r ON r.estufa_id = e.id GROUP BY e.id"""

SENSOR_OUTAGES = f"""WITH {READINGS},
instants AS (
    SELECT DISTINCT sensor_id, estufa_id, ts, if(intervalo_leitura_segundos > 0, intervalo_leitura_segundos, 60) AS step
    FROM readings WHERE estufa_id IS NOT NULL AND ts <= {NOW}
)
SELECT sensor_id, ts AS last_seen, estufa_id, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS next_seen,
    {seconds("ts", f"coalesce(next_seen, {NOW})")} AS gap_seconds
FROM instants QUALIFY gap_seconds > 10 * step::BIGINT"""

FILL_AUDIT = f"""WITH {READINGS}, {HISTORY},
cells AS (
    SELECT *, max(bucket_ts) FILTER (valor IS NOT NULL)
        OVER (PARTITION BY estufa_id, channel ORDER BY bucket_ts ROWS 10 PRECEDING) AS origin
    FROM history_buckets UNPIVOT INCLUDE NULLS (valor FOR channel IN ({CHANNEL_LIST}))
)
SELECT estufa_id, channel, count(valor) AS n_observed, count(origin) - count(valor) AS n_filled,
    count(*) - count(origin) AS n_missing,
    max(date_diff('second', origin, bucket_ts)) FILTER (valor IS NULL) AS max_fill_age_seconds
FROM cells GROUP BY estufa_id, channel"""
