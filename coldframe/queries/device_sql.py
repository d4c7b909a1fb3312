"""DuckDB reference SQL for the ``device`` queries."""

from coldframe.domain import CHANNELS
from coldframe.queries.common_sql import CHANNEL_LIST, MONITOR_FRAME, code, seconds, utc

_SAMPLES = f"""counts AS (SELECT DISTINCT * REPLACE ({utc("cycle_ts")} AS cycle_ts) FROM amostras_adc),
samples AS (
    SELECT estufa_id, cycle_ts, sample_no, adc_temp_solo / 4095 * 330 AS degrees,
        adc_temp_ar * 0 + least(greatest(adc_temp_ar::BIGINT * 25 // 4095 + 15, 15), 40)::DOUBLE AS temp_ar,
        adc_umid_ar * 0 + least(greatest(adc_umid_ar::BIGINT * 70 // 4095 + 20, 20), 90)::DOUBLE AS umid_ar,
        adc_temp_solo * 0 + least(greatest(if(degrees > 50, 20 + 0.3 * (degrees - 50), degrees), 15), 35) AS temp_solo,
        adc_umid_solo * 0 + least(greatest(adc_umid_solo / 4095 * 100, 0), 100) AS umid_solo,
        adc_luz * 0 + least(greatest(adc_luz / 4095 * 100, 0), 100) AS luz,
        (adc_co2::BIGINT * 1650 // 4095 + 350)::DOUBLE AS co2,
        sample_no BETWEEN 0 AND 4 AND adc_temp_ar BETWEEN 0 AND 4095 AND adc_umid_ar BETWEEN 0 AND 4095 AS air,
        sample_no BETWEEN 0 AND 9 AND adc_temp_solo BETWEEN 0 AND 4095 AS soil
    FROM counts
)"""

_CYCLES = f"""{_SAMPLES},
cycles AS (
    SELECT estufa_id, cycle_ts, avg(temp_ar) FILTER (air) AS temp_ar, avg(umid_ar) FILTER (air) AS umid_ar,
        avg(temp_solo) FILTER (soil) AS temp_solo, max(umid_solo) FILTER (sample_no = 0) AS umid_solo,
        max(luz) FILTER (sample_no = 0) AS luz, max(co2) FILTER (sample_no = 0) AS co2,
        count(*) FILTER (air) > 0 AS air_ok, count(*) FILTER (soil) > 0 AS soil_ok
    FROM samples GROUP BY estufa_id, cycle_ts
)"""

DECISIONS = f"""{_CYCLES},
decisions AS (
    SELECT *, coalesce(temp_ar > 30 OR co2 > 1200, FALSE) AS vent_open, coalesce(umid_solo < 55, FALSE) AS dry,
        coalesce(answer, TRUE) AS permitted, air_ok AND soil_ok AS published,
        dry AND permitted AND published AS irrigate
    FROM cycles LEFT JOIN (
        SELECT estufa_id, {utc("cycle_ts")} AS cycle_ts, bool_and(pode_irrigar) AS answer FROM permissoes GROUP BY ALL
    ) USING (estufa_id, cycle_ts)
)"""

_SENT = f"""{_CYCLES},
sent AS (
    SELECT *, list_position({list(CHANNELS)}, channel)::INT - 1 AS pos
    FROM (SELECT * FROM cycles UNPIVOT INCLUDE NULLS (valor FOR channel IN ({CHANNEL_LIST})) WHERE air_ok AND soil_ok)
    LEFT JOIN (
        SELECT s.estufa_id, t.codigo AS channel, arg_min(s.codigo_sensor, s.id) AS codigo_sensor
        FROM sensores s JOIN tipos_sensores t ON t.id = s.tipo_sensor_id GROUP BY ALL
    ) USING (estufa_id, channel)
)"""

CALIBRATE_SAMPLES = f"WITH {_SAMPLES} SELECT estufa_id, cycle_ts, sample_no, {CHANNEL_LIST} FROM samples"

ASSEMBLE_CYCLES = f"WITH {_CYCLES} SELECT * FROM cycles"

DEVICE_CONTROL = f"""WITH {DECISIONS}
SELECT estufa_id, cycle_ts, air_ok, soil_ok, vent_open, if(vent_open, 90, 0) AS vent_angle, dry, permitted, published,
    irrigate
FROM decisions"""

ACTUATOR_RUNS = f"""WITH {DECISIONS},
states AS (
    SELECT estufa_id, cycle_ts, unnest(['pump', 'vent']) AS actuator, unnest([irrigate, vent_open]) AS active
    FROM decisions
),
linked AS (
    SELECT *, coalesce(lag(active) OVER w AND cycle_ts <= lag(cycle_ts) OVER w + INTERVAL 10 SECOND, FALSE) AS goes_on
    FROM states WINDOW w AS (PARTITION BY estufa_id, actuator ORDER BY cycle_ts)
)
SELECT estufa_id, actuator, min(cycle_ts) AS started_at, max(cycle_ts) AS last_cycle_ts, count(*) AS n_cycles,
    {seconds("min(cycle_ts)", "max(cycle_ts)")} + 5 AS duration_seconds
FROM (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY estufa_id, actuator ORDER BY cycle_ts) AS run
    FROM linked WHERE active
) GROUP BY estufa_id, actuator, run"""

DEVICE_PUBLISH_BATCHES = f"""WITH {_SENT}
SELECT estufa_id, cycle_ts, pos, codigo_sensor, valor, ['C', '%', 'C', '%', 'idx', 'ppm'][pos + 1] AS unit FROM sent"""

SAMPLES_TO_SOIL_ALERTS = f"""WITH {_SENT},
received AS (
    SELECT estufa_id AS sender, cycle_ts AS ts, sensor_id, try_cast(valor::VARCHAR AS DECIMAL(10, 4)) AS stored,
        row_number() OVER (ORDER BY cycle_ts, estufa_id, pos) AS id
    FROM sent LEFT JOIN (SELECT {code("codigo_sensor")} AS code, min(id) AS sensor_id FROM sensores GROUP BY ALL)
        ON code = nullif({code("codigo_sensor")}, '')
    QUALIFY count(sensor_id + stored) OVER (PARTITION BY estufa_id, cycle_ts) = 6
),
readings AS (
    SELECT r.id, ts, time_bucket(INTERVAL 30 SECOND, ts) AS bucket_ts, stored AS valor, s.estufa_id, t.codigo AS channel
    FROM received r JOIN sensores s ON s.id = r.sensor_id LEFT JOIN tipos_sensores t ON t.id = s.tipo_sensor_id
),
{MONITOR_FRAME}
SELECT estufa_id, n_cycles, n_published, coalesce(n, 0) // 6 AS n_accepted, coalesce(n, 0) AS n_readings, bucket_ts,
    umid_solo, CASE WHEN umid_solo < 30 THEN 'low' WHEN umid_solo >= 30 THEN 'ok' END AS status
FROM (
    SELECT estufa_id, count(*) AS n_cycles, count(*) FILTER (air_ok AND soil_ok) AS n_published FROM cycles GROUP BY 1
)
LEFT JOIN (SELECT sender AS estufa_id, count(*) AS n FROM received GROUP BY sender) USING (estufa_id)
LEFT JOIN frame_end USING (estufa_id)"""
