"""DuckDB SQL equivalents of the ``training`` queries that involve no randomness."""

from coldframe.domain import FEATURES
from coldframe.queries.common_sql import (
    IS_COMPLETE,
    LAST_DAY,
    READINGS,
    within_last_minutes,
)

_DATASET_CTE = f"""{READINGS}, {LAST_DAY},
dataset AS (
    SELECT estufa_id, bucket_ts, temp_solo AS temperatura_solo, co2 AS qualidade_ar_ppm, temp_ar AS temperatura_ar,
        umid_ar AS umidade_ar, umid_solo AS umidade_solo, luz AS luminosidade, (umid_solo < 30)::INT AS target_irrigar
    FROM last_day WHERE {IS_COMPLETE}
)"""

TRAINING_SET = f"WITH {_DATASET_CTE} SELECT * FROM dataset"

_STAGES = {
    "raw": f"readings WHERE {within_last_minutes(1440)}",
    "aligned": "last_day",
    "dataset": "dataset",
    "class_0": "dataset WHERE target_irrigar = 0",
    "class_1": "dataset WHERE target_irrigar = 1",
}

STAGE_COUNTS = f"WITH {_DATASET_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT estufa_id) AS n_greenhouses FROM {source}"
    for stage, source in _STAGES.items()
)

FEATURE_HISTOGRAMS = f"""WITH {_DATASET_CTE},
cells AS (
    SELECT feature, valor::DECIMAL(18, 4) AS v FROM dataset UNPIVOT (valor FOR feature IN ({", ".join(FEATURES)}))
),
ranges AS (
    SELECT feature, if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS low, max(v) + pad - low AS span
    FROM cells GROUP BY feature
),
bins AS (
    SELECT feature, bin, low + span * bin * 0.05 AS lo, low + span * (bin + 1) * 0.05 AS hi
    FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges)
)
SELECT b.feature, bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi, count(v) AS n
FROM bins b LEFT JOIN cells c ON c.feature = b.feature AND v >= lo AND v < hi + (bin = 19)::INT
GROUP BY ALL"""
