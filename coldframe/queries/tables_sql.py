"""DuckDB SQL equivalents of the ``tables`` queries."""

from __future__ import annotations

from coldframe.queries.common_sql import NOW, READINGS, code, utc
from coldframe.queries.history_sql import CROP_RANGE_ALERTS, RANGE_ALERTS

_GREENHOUSE_ROWS_CTE = """greenhouse_rows AS (
    SELECT * FROM estufas_carga
    WHERE id IS NOT NULL AND data_instalacao IS NOT NULL AND length(nome) <= 200 AND length(localizacao) <= 200
        AND coalesce(length(status), 0) <= 20 AND coalesce(abs(area_m2), 0) < 100000000
)"""

_TYPED_SENSORS_CTE = f"""typed_sensors AS (
    SELECT *, (SELECT min(t.id) FROM tipos_sensores t WHERE {code("t.codigo")} = {code("c.tipo_codigo")}) AS type_id
    FROM sensores_carga c
)"""


def build_sensor_load_ctes(greenhouse_ids_sql: str) -> str:
    """Build the CTEs ``sensor_rows`` (valid staged sensors) and ``new_sensors`` (those a row-by-row load inserts)."""
    return f"""{_TYPED_SENSORS_CTE},
sensor_rows AS (
    SELECT *, {code("codigo_sesnor")} AS code, row_number() OVER (ORDER BY seq) AS turn FROM typed_sensors
    WHERE id IS NOT NULL AND data_instalacao IS NOT NULL AND type_id IS NOT NULL AND estufa_id IN ({greenhouse_ids_sql})
        AND length(codigo_sesnor) <= 50 AND coalesce(length(localizacao_sensor), 0) <= 100
        AND coalesce(length(status), 0) <= 20
),
turns(turn, went_in, ids, codes) AS (
    SELECT 0::BIGINT, FALSE, coalesce(list(id), []), coalesce(list({code("codigo_sensor")}), []) FROM sensores
    UNION ALL
    SELECT r.turn, NOT (list_contains(ids, r.id) OR list_contains(codes, r.code)) AS is_free,
        if(is_free, list_append(ids, r.id), ids), if(is_free, list_append(codes, r.code), codes)
    FROM turns t JOIN sensor_rows r ON r.turn = t.turn + 1
),
new_sensors AS (SELECT * FROM sensor_rows WHERE turn IN (SELECT turn FROM turns WHERE went_in))"""


UPSERT_GREENHOUSES = f"""WITH {_GREENHOUSE_ROWS_CTE},
versions AS (SELECT * FROM estufas UNION ALL BY NAME SELECT * FROM greenhouse_rows)
SELECT id, first(nome) OVER newest AS nome, first(localizacao) OVER newest AS localizacao, latitude, longitude,
    area_m2::DECIMAL(10, 2) AS area_m2, tipo_cultura, {utc("data_instalacao")} AS data_instalacao, status, observacoes,
    {utc("created_at")} AS created_at, {utc("updated_at")} AS updated_at
FROM versions WINDOW newest AS (PARTITION BY id ORDER BY seq DESC NULLS LAST)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq NULLS FIRST) = 1"""

INSERT_NEW_SENSORS = f"""WITH RECURSIVE {build_sensor_load_ctes("SELECT id FROM estufas")}
SELECT id, estufa_id, tipo_sensor_id, codigo_sensor, pino_gpio, localizacao_sensor,
    {utc("data_instalacao")} AS data_instalacao, intervalo_leitura_segundos, status, FALSE AS inserted
FROM sensores
UNION ALL
SELECT id, estufa_id, type_id, codigo_sesnor, pino_gpio, localizacao_sensor, {utc("data_instalacao")}, 60, status, TRUE
FROM new_sensors"""

LOAD_REGISTRY = f"""WITH RECURSIVE {_GREENHOUSE_ROWS_CTE},
{build_sensor_load_ctes("SELECT id FROM estufas UNION SELECT id FROM greenhouse_rows")}
SELECT 'estufas' AS target, seq, id,
    CASE WHEN seq NOT IN (SELECT seq FROM greenhouse_rows) THEN 'refused'
        WHEN id IN (SELECT id FROM estufas) OR id IN (SELECT g.id FROM greenhouse_rows g WHERE g.seq < c.seq)
        THEN 'updated' ELSE 'inserted' END AS outcome
FROM estufas_carga c
UNION ALL
SELECT 'sensores', seq, id,
    CASE WHEN seq IN (SELECT seq FROM new_sensors) THEN 'inserted'
        WHEN seq IN (SELECT seq FROM sensor_rows) THEN 'skipped' ELSE 'refused' END
FROM sensores_carga"""

LOAD_WITH_DEFAULTS = f"""WITH {_TYPED_SENSORS_CTE}
SELECT seq, id, estufa_id, type_id AS tipo_sensor_id, codigo_sesnor AS codigo_sensor, pino_gpio, localizacao_sensor,
    {utc("data_instalacao")} AS data_instalacao, NULL::TIMESTAMP AS data_ultima_calibracao,
    60 AS intervalo_leitura_segundos, status, NULL::VARCHAR AS parametros_calibracao
FROM typed_sensors"""

_VIOLATION_CONDITIONS = [
    *[
        ("estufas_carga", c, "not_null", f"{c} IS NULL")
        for c in ("id", "nome", "localizacao", "data_instalacao")
    ],
    ("estufas_carga", "nome", "too_long", "length(nome) > 200"),
    ("estufas_carga", "localizacao", "too_long", "length(localizacao) > 200"),
    ("estufas_carga", "status", "too_long", "length(status) > 20"),
    ("estufas_carga", "area_m2", "out_of_range", "abs(area_m2) >= 100000000"),
    *[
        ("sensores_carga", c, "not_null", f"{c} IS NULL")
        for c in ("id", "estufa_id", "tipo_codigo", "codigo_sesnor", "data_instalacao")
    ],
    ("sensores_carga", "tipo_codigo", "too_long", "length(tipo_codigo) > 20"),
    ("sensores_carga", "codigo_sesnor", "too_long", "length(codigo_sesnor) > 50"),
    (
        "sensores_carga",
        "localizacao_sensor",
        "too_long",
        "length(localizacao_sensor) > 100",
    ),
    ("sensores_carga", "status", "too_long", "length(status) > 20"),
]

CHECK_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, seq, '{column}' AS column_name, '{rule}' AS rule FROM {table} WHERE {condition}"
    for table, column, rule, condition in _VIOLATION_CONDITIONS
)

CHECK_UNIQUE = f"""WITH held(key_name, key_value, staged) AS (
    SELECT 'estufas.id', id::VARCHAR, FALSE FROM estufas
    UNION ALL SELECT 'estufas.id', id::VARCHAR, TRUE FROM estufas_carga
    UNION ALL SELECT 'sensores.id', id::VARCHAR, FALSE FROM sensores
    UNION ALL SELECT 'sensores.id', id::VARCHAR, TRUE FROM sensores_carga
    UNION ALL SELECT 'sensores.codigo_sensor', {code("codigo_sensor")}, FALSE FROM sensores
    UNION ALL SELECT 'sensores.codigo_sensor', {code("codigo_sesnor")}, TRUE FROM sensores_carga
    UNION ALL SELECT 'tipos_sensores.codigo', {code("codigo")}, FALSE FROM tipos_sensores
)
SELECT key_name, key_value, count(*) FILTER (NOT staged) AS n_stored, count(*) FILTER (staged) AS n_staged
FROM held WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

CHECK_FOREIGN_KEYS = """SELECT 'leituras.sensor_id' AS foreign_key, id AS child_id, sensor_id AS missing_id
FROM leituras WHERE sensor_id NOT IN (SELECT id FROM sensores)
UNION ALL SELECT 'sensores.estufa_id', id, estufa_id FROM sensores WHERE estufa_id NOT IN (SELECT id FROM estufas)
UNION ALL SELECT 'sensores.tipo_sensor_id', id, tipo_sensor_id
FROM sensores WHERE tipo_sensor_id NOT IN (SELECT id FROM tipos_sensores)
UNION ALL SELECT 'predicoes_ml.estufa_id', id, estufa_id
FROM predicoes_ml WHERE estufa_id NOT IN (SELECT id FROM estufas)"""

CHECK_RESTRICT = """WITH uses(table_name, id, n_children) AS (
    SELECT 'estufas', id, (SELECT count(*) FROM sensores WHERE estufa_id = p.id)
        + (SELECT count(*) FROM predicoes_ml WHERE estufa_id = p.id) FROM estufas p
    UNION ALL SELECT 'sensores', id, (SELECT count(*) FROM leituras WHERE sensor_id = p.id) FROM sensores p
    UNION ALL SELECT 'tipos_sensores', id, (SELECT count(*) FROM sensores WHERE tipo_sensor_id = p.id)
    FROM tipos_sensores p
)
SELECT *, n_children > 0 AS blocked FROM uses"""

STORE_READINGS_BY_DAY = f"""WITH {READINGS}
SELECT ts::DATE AS reading_date, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors, min(id) AS min_id,
    max(id) AS max_id, sum(valor)::DECIMAL(20, 4) AS sum_valor, count(raw_data) AS n_raw_data
FROM readings GROUP BY ALL"""

EXPIRE_OLD_READINGS = f"""WITH {READINGS}
SELECT sensor_id, count(*) FILTER (NOT kept) AS n_removed, count(*) FILTER (kept) AS n_kept,
    min(ts) FILTER (kept) AS oldest_kept
FROM (SELECT *, ts >= {NOW} - INTERVAL 365 DAY AS kept FROM readings) GROUP BY sensor_id"""

NIGHTLY_MAINTENANCE = f"""WITH stored(table_name, ts, valor) AS (
    SELECT 'leituras', {utc("timestamp_leitura")}, valor FROM leituras
    UNION ALL SELECT 'alertas', timestamp_alerta, valor_lido FROM ({RANGE_ALERTS})
    UNION ALL SELECT 'alertas', timestamp_alerta, valor_lido FROM ({CROP_RANGE_ALERTS}) WHERE NOT suppressed
)
SELECT table_name, ts::DATE AS reading_date, count(*) AS n_backed_up, sum(valor)::DECIMAL(28, 4) AS sum_valor,
    count(*) FILTER (ts >= {NOW} - INTERVAL 365 DAY) AS n_kept, n_backed_up - n_kept AS n_removed
FROM stored GROUP BY table_name, reading_date"""
