"""Binary classification metrics, computed for every ``modelo_versao`` at once.

The input has one row per prediction: ``modelo_versao``, the true ``label`` and ``pred``, both 0 or 1, and ``score``,
the predicted probability of class 1, or null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.domain import (
    CONFIDENCE_THRESHOLD,
    IRRIGATION,
    SOIL_CHANNEL,
    SOIL_FEATURE,
    SOIL_THRESHOLD,
)
from coldframe.functions.json_text import as_number, with_parsed_json
from coldframe.functions.rules import needs_water
from coldframe.functions.timestamps import add_hours
from coldframe.operators.joins import as_of_join
from coldframe.operators.sequences import SLICE, quantile_cuts, with_running_totals
from coldframe.sources.scratch import materialize

VERSION_COLUMN = "modelo_versao"
OUTCOME_TOLERANCE_SECONDS = 30 * 60

_SCORE_SLICES = 1024


def _filter_irrigation_predictions(log: DataFrame) -> DataFrame:
    predictions = log.filter(
        (F.col("tipo_predicao") == IRRIGATION) & F.col("valor_predito").isin("0", "1")
    )
    return predictions.withColumn("pred", (F.col("valor_predito") == "1").cast("int"))


def label_logged_predictions(
    log: DataFrame, threshold: float = SOIL_THRESHOLD
) -> DataFrame:
    """Label logged irrigation predictions by applying the threshold rule to their soil moisture feature.

    Predictions without a numeric moisture feature are dropped. ``confidence`` is the logged percentage as a fraction.
    """
    parsed = with_parsed_json(
        _filter_irrigation_predictions(log), "features_utilizadas"
    )
    with_moisture = parsed.withColumn(
        SOIL_FEATURE,
        as_number(F.try_variant_get("document", f"$.{SOIL_FEATURE}", "variant")),
    )
    # Compute the complement in decimal so that 70% for class 0 and 30% for class 1 give exactly the same score.
    percent_sql = "if(confianca BETWEEN 0 AND 100, if(pred = 1, confianca, 100 - confianca), NULL)"
    return with_moisture.filter(F.isnotnull(SOIL_FEATURE)).select(
        F.coalesce(VERSION_COLUMN, F.lit("unknown")).alias(VERSION_COLUMN),
        needs_water(SOIL_FEATURE, threshold).alias("label"),
        "pred",
        F.expr(f"double({percent_sql} * 0.01BD) AS score"),
        F.expr("double(confianca * 0.01BD) AS confidence"),
    )


def accuracy(
    predictions: DataFrame, min_confidence: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compute accuracy overall and for predictions with ``confidence`` of at least ``min_confidence``."""
    is_correct = F.col("label") == F.col("pred")
    is_confident = F.col("confidence") >= min_confidence
    return predictions.groupBy(VERSION_COLUMN).agg(
        F.count("*").alias("n"),
        F.count_if(is_correct).alias("n_correct"),
        (F.count_if(is_correct) / F.count("*")).alias("accuracy"),
        F.count_if(is_confident).alias("n_confident"),
        F.try_divide(
            F.count_if(is_correct & is_confident), F.count_if(is_confident)
        ).alias("accuracy_confident"),
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return one row per version with ``tn``, ``fp``, ``fn`` and ``tp``."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return predictions.groupBy(VERSION_COLUMN).agg(
        *[
            F.expr(f"count_if(label = {label} AND pred = {pred}) AS {name}")
            for name, (label, pred) in cells.items()
        ]
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot ``confusion_counts`` into four rows per version, for versions whose labels include both classes."""
    unpivot_sql = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (true_label, pred, n)"
    )
    return counts.filter("tn + fp > 0 AND fn + tp > 0").selectExpr(
        VERSION_COLUMN, unpivot_sql
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support from ``confusion_counts``.

    Each version has one row per class present, plus the macro and weighted averages.
    """
    class_counts = counts.selectExpr(
        VERSION_COLUMN,
        "stack(2, '0', tn, tn + fn, tn + fp, '1', tp, tp + fp, tp + fn) AS (class, hits, predicted, support)",
    )
    class_metrics = class_counts.filter("predicted + support > 0").withColumns(
        {
            "precision": F.expr("hits / greatest(predicted, 1)"),
            "recall": F.expr("hits / greatest(support, 1)"),
            "f1": F.expr("2 * hits / (predicted + support)"),
        }
    )
    report_rows = class_metrics.selectExpr(
        "*",
        "stack(3, class, 1L, 'macro avg', 1L, 'weighted avg', support) AS (label, weight)",
    )
    return report_rows.groupBy(VERSION_COLUMN, "label").agg(
        *[
            F.expr(f"sum({name} * weight) / sum(weight) AS {name}")
            for name in ("precision", "recall", "f1")
        ],
        F.sum("support").alias("support"),
    )


def compute_threshold_counts(predictions: DataFrame) -> DataFrame:
    """Compute cumulative counts per version and distinct score, as input to the ROC and precision-recall curves.

    Only versions whose labels include both classes are returned. ``point_no`` ranks scores in descending order from 1;
    ``tp`` and ``fp`` count the rows scoring at least ``threshold``. Point 0 represents a threshold above every score.
    ``positives``, ``negatives``, ``auc`` (trapezoidal rule) and ``average_precision`` (step sum, without interpolation)
    are constant within a version.
    """
    scores = predictions.filter("score IS NOT NULL").groupBy(
        VERSION_COLUMN, F.col("score").alias("threshold")
    )
    scores = materialize(
        scores.agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
        )
    )
    sliced = scores.withColumn(SLICE, F.floor((1 - F.col("threshold")) * _SCORE_SLICES))
    increments = {"point_no": F.lit(1), "tp": F.col("ones"), "fp": F.col("zeros")}
    cumulative = with_running_totals(
        sliced, [VERSION_COLUMN], [F.desc("threshold")], increments
    )

    totals = cumulative.groupBy(VERSION_COLUMN).agg(
        F.sum("ones").alias("positives"),
        F.sum("zeros").alias("negatives"),
        F.expr(
            "try_divide(sum(zeros * (tp - ones / 2)), double(sum(ones)) * sum(zeros)) AS auc"
        ),
        F.expr(
            "try_divide(sum(ones * (tp / (tp + fp))), sum(ones)) AS average_precision"
        ),
    )
    point = "struct(int(point_no) AS point_no, threshold, tp, fp)"
    origin = "struct(0 AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    points = cumulative.selectExpr(
        VERSION_COLUMN,
        f"inline(if(point_no = 1, array({origin}, {point}), array({point})))",
    )
    return points.join(totals.filter("positives > 0 AND negatives > 0"), VERSION_COLUMN)


def roc_curve(threshold_counts: DataFrame) -> DataFrame:
    return threshold_counts.selectExpr(
        VERSION_COLUMN,
        "point_no",
        "threshold",
        "fp / negatives AS fpr",
        "tp / positives AS tpr",
        "auc",
    )


def pr_curve(threshold_counts: DataFrame) -> DataFrame:
    precision = "if(point_no = 0, 1D, tp / (tp + fp)) AS precision"
    recall = "tp / positives AS recall"
    return threshold_counts.selectExpr(
        VERSION_COLUMN, "point_no", "threshold", precision, recall, "average_precision"
    )


def compute_prediction_outcomes(
    log: DataFrame,
    soil_readings: DataFrame,
    cuts: Sequence[float] = (),
    threshold: float = SOIL_THRESHOLD,
) -> DataFrame:
    """Check each logged prediction against the latest moisture reading in the 30 minutes up to the end of its horizon.

    ``cuts`` are the ``quantile_cuts`` of the reading timestamps. They are combined with the cuts of the due timestamps
    and only affect partition balance.
    """
    due_ts = add_hours("timestamp_predicao", F.col("horizonte_horas")).alias("due_ts")
    predictions = _filter_irrigation_predictions(log).select(
        "id", "estufa_id", due_ts, "pred"
    )
    observations = soil_readings.groupBy(
        "estufa_id", F.col("timestamp_leitura").alias("observed_at")
    )
    observations = observations.agg(
        F.max_by("valor", "id").cast("double").alias("valor")
    )
    cuts = sorted({*cuts, *quantile_cuts(predictions, "due_ts")})
    return as_of_join(
        predictions,
        observations,
        "estufa_id",
        "due_ts",
        OUTCOME_TOLERANCE_SECONDS,
        cuts,
    ).select(
        "id",
        "estufa_id",
        "due_ts",
        "observed_at",
        F.col("valor").alias(SOIL_CHANNEL),
        (needs_water("valor", threshold) == F.col("pred")).alias("correct"),
    )
