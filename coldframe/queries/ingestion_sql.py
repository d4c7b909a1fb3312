"""DuckDB reference SQL for the ``ingestion`` queries."""

from __future__ import annotations

from coldframe.queries.common_sql import (
    code,
    parse_timestamp,
    number,
    strict_json,
    trimmed,
    utc,
)
from coldframe.queries.tables_sql import build_sensor_load_ctes

ELEMENTS = f"""batches AS (
    SELECT batch_id, {utc("received_at")} AS received_at, {strict_json("body")} AS document,
        if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), []) AS items, len(items)::INT AS n_elements
    FROM (SELECT DISTINCT * FROM lotes)
),
elements AS (
    SELECT *, item ->> '$.codigo_sensor' AS sent_code, {code("sent_code")} AS code,
        {trimmed("item ->> '$.valor'")} AS sent_value, nullif(item ->> '$.ts', '') AS sent_ts
    FROM (
        SELECT batch_id, received_at, n_elements, unnest(items) AS item, unnest(range(n_elements))::INT AS pos
        FROM batches
    )
)"""


def judged(name: str, registry: str) -> str:
    """Build CTEs ``<name>`` (elements validated against a registry) and ``<name>_accepted`` (valid batches only)."""
    return f"""{name} AS (
    SELECT *,
        CASE WHEN json_type(item, '$.valor') = 'BOOLEAN' THEN (sent_value = 'true')::INT::DECIMAL(10, 4)
            ELSE {number("sent_value", "DECIMAL(10, 4)")} END AS valor,
        if(sent_ts IS NULL, received_at, {parse_timestamp("sent_ts")}) AS timestamp_leitura,
        CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'bad_element'
            WHEN coalesce(code, '') = '' THEN 'empty_code' WHEN sensor_id IS NULL THEN 'unknown_sensor'
            WHEN valor IS NULL THEN 'bad_value' WHEN timestamp_leitura IS NULL THEN 'bad_ts' END AS reason
    FROM elements
    LEFT JOIN (SELECT {code("codigo_sensor")} AS code, min(id) AS sensor_id FROM {registry} GROUP BY ALL) USING (code)
),
{name}_accepted AS (
    SELECT * FROM {name} WHERE batch_id NOT IN (SELECT batch_id FROM {name} WHERE reason IS NOT NULL)
)"""


VALIDATED_ELEMENTS = f"{ELEMENTS}, {judged('judged', 'sensores')}"
_MAX_ID = "(SELECT coalesce(max(id), 0) FROM leituras)"

VALIDATE_READINGS = f"""WITH {VALIDATED_ELEMENTS}
SELECT batch_id, pos, if(reason IN ('bad_element', 'empty_code'), NULL, sent_code) AS codigo_sensor, reason
FROM judged WHERE reason IS NOT NULL"""

BATCH_VERDICTS = f"""WITH {VALIDATED_ELEMENTS}
SELECT batch_id,
    CASE WHEN n_elements = 0 THEN 'bad_body' WHEN faults IS NULL THEN 'accepted' ELSE 'rejected' END AS verdict,
    n_elements, if(faults IS NULL, n_elements, 0) AS inseridos, coalesce(faults, []) AS reasons
FROM batches LEFT JOIN (
    SELECT batch_id, list(reason ORDER BY pos) AS faults FROM judged WHERE reason IS NOT NULL GROUP BY batch_id
) USING (batch_id)"""

UNREGISTERED_SENSOR_CODES = f"""WITH {VALIDATED_ELEMENTS}
SELECT code AS codigo_sensor, sum(n)::BIGINT AS n_elements, count(*) AS n_batches, sum(size)::BIGINT AS n_elements_lost,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT code, batch_id, received_at, n_elements AS size, count(*) AS n FROM judged
    WHERE reason = 'unknown_sensor' AND json_type(item, '$.codigo_sensor') = 'VARCHAR' GROUP BY ALL
) GROUP BY code"""

INGEST_READING_BATCHES = f"""WITH {VALIDATED_ELEMENTS}
SELECT batch_id, pos, {_MAX_ID} + row_number() OVER (ORDER BY batch_id, pos) AS id,
    sensor_id, valor, timestamp_leitura,
    'normal' AS status_leitura, coalesce((item -> '$.raw_data')::VARCHAR, '{{}}') AS raw_data, received_at AS created_at
FROM judged_accepted"""

_UPDATED_REGISTRY = "(SELECT id, codigo_sensor FROM sensores UNION ALL SELECT id, codigo_sesnor FROM new_sensors)"

REPLAY_REJECTED_BATCHES = f"""WITH RECURSIVE {VALIDATED_ELEMENTS}, {build_sensor_load_ctes("SELECT id FROM estufas")},
{judged("rejudged", _UPDATED_REGISTRY)}
SELECT batch_id, pos, sensor_id, valor, timestamp_leitura, sensor_id NOT IN (SELECT id FROM sensores) AS new_sensor
FROM rejudged_accepted WHERE batch_id NOT IN (SELECT batch_id FROM judged_accepted)"""

_LINES = f"""lines AS (
    SELECT DISTINCT linha_id, {trimmed("codigo_sensor")} AS sent_code, replace({trimmed("valor")}, ',', '.') AS digits,
        {parse_timestamp(trimmed("timestamp_leitura"))} AS ts
    FROM leituras_texto
)"""

CLEAN_READINGS = f"""WITH {_LINES}
SELECT linha_id, sent_code AS codigo_sensor, {number("digits", "DOUBLE")} AS valor, ts AS timestamp_leitura
FROM lines WHERE ts IS NOT NULL"""

IMPORT_TEXT_READINGS = f"""WITH {_LINES}
SELECT linha_id, {_MAX_ID} + row_number() OVER (ORDER BY linha_id) AS id, sensor_id,
    {number("digits", "DECIMAL(10, 4)")} AS valor, ts AS timestamp_leitura, 'normal' AS status_leitura
FROM lines JOIN (SELECT {code("codigo_sensor")} AS code, min(id) AS sensor_id FROM sensores GROUP BY ALL)
    ON code = upper(sent_code)
WHERE code <> '' AND ts IS NOT NULL AND valor IS NOT NULL"""
