"""DuckDB SQL that reproduces the final output of the ``streams`` queries."""

from coldframe.queries.alignment_sql import ALIGN_READINGS
from coldframe.queries.common_sql import HISTORY, READINGS
from coldframe.queries.device_sql import DECISIONS
from coldframe.queries.history_sql import SOIL
from coldframe.queries.ingestion_sql import VALIDATED_ELEMENTS
from coldframe.queries.monitoring_sql import FRAME_CELLS_CTE

STREAM_INGEST = f"""WITH {VALIDATED_ELEMENTS}
SELECT batch_id, pos, sensor_id, valor, timestamp_leitura, 'normal' AS status_leitura, received_at AS created_at
FROM judged_accepted"""

STREAM_CONTROL = f"""WITH {DECISIONS}
SELECT estufa_id, cycle_ts, temp_ar, umid_solo, co2, vent_open, published, irrigate FROM decisions"""

STREAM_BUCKETS = f"WITH {READINGS}, {HISTORY} SELECT * FROM history_buckets"

STREAM_FORWARD_FILL = ALIGN_READINGS

STREAM_LATEST = f"""WITH {READINGS}
SELECT sensor_id, last(id ORDER BY ts, id) AS leitura_id, last(valor ORDER BY ts, id) AS valor,
    max(ts) AS timestamp_leitura, count(*) AS n_readings
FROM readings GROUP BY sensor_id"""

STREAM_ALERT_CHANGES = f"""WITH {READINGS}, {SOIL}
SELECT estufa_id, bucket_ts, if(umid_solo < 30, 'low', 'ok') AS status, umid_solo
FROM soil_points WHERE (umid_solo < 30) <> coalesce(previous < 30, FALSE)"""

STREAM_MONITOR = f"""WITH {READINGS}, {FRAME_CELLS_CTE}
SELECT estufa_id, channel, window_minutes, last(valor ORDER BY bucket_ts) AS latest,
    if(latest IS NULL, NULL, avg(valor)) AS mean,
    CASE WHEN channel <> 'umid_solo' THEN NULL WHEN latest < 30 THEN 'low' WHEN latest >= 30 THEN 'ok' END AS status
FROM frame_cells GROUP BY estufa_id, channel, window_minutes"""
