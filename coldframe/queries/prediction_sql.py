"""DuckDB SQL that reproduces the model inputs of the ``prediction`` queries."""

from coldframe.domain import CHANNEL_TO_FEATURE
from coldframe.queries.common_sql import number, strict_json, trimmed

_FEATURE_NAMES = CHANNEL_TO_FEATURE.values()
_JSON_FEATURE_COLUMNS = ", ".join(
    number(trimmed(f"item ->> '$.{name}'"), "DOUBLE") + f" AS {name}"
    for name in _FEATURE_NAMES
)

PARSE_FEATURE_PAYLOADS = f"""WITH requests AS (
    SELECT pedido_id, {strict_json("body")} AS document,
        if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS items
    FROM (SELECT DISTINCT * FROM pedidos_predicao) WHERE formato = 'json'
)
SELECT pedido_id, pos, {_JSON_FEATURE_COLUMNS}
FROM (SELECT pedido_id, unnest(items) AS item, unnest(range(len(items)))::INT AS pos FROM requests)
QUALIFY bool_and(json_type(item) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY pedido_id)"""

_CSV_FEATURE_COLUMNS = ", ".join(
    number(f"trim(cells[list_position(names, '{name}')], ' ')", "DOUBLE")
    + f" AS {name}"
    for name in _FEATURE_NAMES
)

PARSE_FEATURE_FILES = rf"""WITH files AS (
    SELECT pedido_id, [string_split(l, ',') FOR l IN regexp_split_to_array(body, '\r?\n') IF l <> ''] AS lines
    FROM (SELECT DISTINCT * FROM pedidos_predicao) WHERE formato = 'csv'
)
SELECT pedido_id, pos, {_CSV_FEATURE_COLUMNS}
FROM (SELECT pedido_id, lines[1] AS names, unnest(lines) AS cells, unnest(range(len(lines)))::INT - 1 AS pos FROM files)
WHERE pos >= 0"""
