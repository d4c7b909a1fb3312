"""DuckDB reference SQL for the ``evaluation`` queries."""

from coldframe.queries.common_sql import READINGS, strict_json, utc

_IRRIGATION_PREDICTIONS = f"""answers AS (
    SELECT *, {strict_json("features_utilizadas")} AS features, (valor_predito = '1')::INT AS pred FROM predicoes_ml
    WHERE tipo_predicao = 'irrigacao' AND valor_predito IN ('0', '1')
)"""

_LABELLED = f"""{_IRRIGATION_PREDICTIONS},
labelled AS (
    SELECT coalesce(modelo_versao, 'unknown') AS modelo_versao, pred, confianca,
        (try_cast(features ->> '$.umidade_solo' AS DOUBLE) < 30)::INT AS truth
    FROM answers WHERE json_type(features, '$.umidade_solo') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)"""

PREDICTION_ACCURACY = f"""WITH {_LABELLED}
SELECT modelo_versao, count(*) AS n, count(*) FILTER (pred = truth) AS n_correct, avg((pred = truth)::INT) AS accuracy,
    count(*) FILTER (confianca >= 75) AS n_confident,
    avg((pred = truth)::INT) FILTER (confianca >= 75) AS accuracy_confident
FROM labelled GROUP BY modelo_versao"""

CONFUSION_MATRIX = f"""WITH {_LABELLED}
SELECT modelo_versao, cell // 2 AS true_label, cell % 2 AS pred, count(*) FILTER (2 * truth + answer = cell) AS n
FROM (SELECT modelo_versao, truth, pred AS answer, unnest([0, 1, 2, 3]) AS cell FROM labelled)
GROUP BY modelo_versao, cell HAVING count(DISTINCT truth) = 2"""

CLASSIFICATION_REPORT = f"""WITH {_LABELLED},
classes AS (
    SELECT modelo_versao, class::VARCHAR AS label, coalesce(avg((truth = class)::INT) FILTER (pred = class), 0) AS p,
        coalesce(avg((pred = class)::INT) FILTER (truth = class), 0) AS r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
        count(*) FILTER (truth = class) AS n
    FROM (SELECT *, unnest(list_distinct([truth, pred])) AS class FROM labelled) GROUP BY modelo_versao, class
)
SELECT modelo_versao, label, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT modelo_versao, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY 1
UNION ALL SELECT modelo_versao, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
    sum(n)::BIGINT
FROM classes GROUP BY 1"""

_CURVE_POINTS = f"""{_LABELLED},
scores AS (
    SELECT modelo_versao, (if(pred = 1, confianca, 100 - confianca) * 0.01)::DOUBLE AS threshold,
        sum(truth) AS ones, sum(1 - truth) AS zeros
    FROM labelled WHERE confianca BETWEEN 0 AND 100 GROUP BY ALL
),
reached AS (
    SELECT modelo_versao, (row_number() OVER down)::INT AS point_no, threshold,
        sum(zeros) OVER down / sum(zeros) OVER whole AS fpr, sum(ones) OVER down / sum(ones) OVER whole AS tpr,
        sum(ones) OVER down / sum(ones + zeros) OVER down AS share
    FROM scores
    WINDOW whole AS (PARTITION BY modelo_versao), down AS (PARTITION BY modelo_versao ORDER BY threshold DESC)
    QUALIFY sum(ones) OVER whole > 0 AND sum(zeros) OVER whole > 0
),
points AS (
    SELECT *, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS strip, (tpr - lag(tpr) OVER w) * share AS gain
    FROM (SELECT * FROM reached UNION ALL SELECT DISTINCT modelo_versao, 0, NULL, 0, 0, 1 FROM reached)
    WINDOW w AS (PARTITION BY modelo_versao ORDER BY point_no)
)"""

ROC_CURVE = f"""WITH {_CURVE_POINTS}
SELECT modelo_versao, point_no, threshold, fpr, tpr, sum(strip) OVER (PARTITION BY modelo_versao) AS auc FROM points"""

PR_CURVE = f"""WITH {_CURVE_POINTS}
SELECT modelo_versao, point_no, threshold, share AS "precision", tpr AS recall,
    sum(gain) OVER (PARTITION BY modelo_versao) AS average_precision
FROM points"""

PREDICTION_OUTCOMES = f"""WITH {READINGS}, {_IRRIGATION_PREDICTIONS},
due AS (SELECT id, estufa_id, pred, {utc("timestamp_predicao")} + to_hours(horizonte_horas) AS due_ts FROM answers)
SELECT d.id, d.estufa_id, due_ts, ts AS observed_at, valor::DOUBLE AS umid_solo, (valor < 30)::INT = pred AS correct
FROM due d LEFT JOIN (SELECT * FROM readings WHERE channel = 'umid_solo') r
    ON r.estufa_id = d.estufa_id AND ts BETWEEN due_ts - INTERVAL 30 MINUTE AND due_ts
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY ts DESC, r.id DESC) = 1"""
