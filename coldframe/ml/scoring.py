"""Model scoring helpers and output schemas for predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.domain import CHANNEL_TO_FEATURE, FEATURES, IRRIGATION, SOIL_FEATURE
from coldframe.functions.rules import confidence, missing_features, needs_water
from coldframe.ml.model import Model

RULE_FIELD = "regra_umidade_solo<limiar"


def score_with_rule(df: DataFrame, model: Model) -> DataFrame:
    """Add ``missing`` and, for complete rows, ``pred``, ``proba_irrigar`` and the moisture rule result ``regra``."""
    scored = model.score(
        df.withColumn("missing", missing_features(model.metadata.features))
    ).drop("margin")
    output_cols = {
        "pred": F.col("pred"),
        "proba_irrigar": F.col("proba_irrigar"),
        "regra": needs_water(SOIL_FEATURE, model.metadata.umidade_solo_threshold),
    }
    return scored.withColumns(
        {
            name: F.when(F.size("missing") == 0, column)
            for name, column in output_cols.items()
        }
    )


def with_prediction_confidence(latest_df: DataFrame, model: Model | None) -> DataFrame:
    """Add ``missing``, ``pred`` and ``confidence`` to rows with channel columns. Only complete rows are scored."""
    features_df = latest_df.withColumns(
        {feature: F.col(channel) for channel, feature in CHANNEL_TO_FEATURE.items()}
    )
    if model is None:
        null_predictions = {
            "pred": F.lit(None).cast("int"),
            "proba_irrigar": F.lit(None).cast("double"),
        }
        scored = features_df.withColumns(
            {"missing": missing_features(), **null_predictions}
        )
    else:
        scored = score_with_rule(features_df, model)
    return scored.select(
        *latest_df.columns,
        "missing",
        "pred",
        confidence("proba_irrigar").alias("confidence"),
    )


def build_prediction_records(
    scored: DataFrame, id_cols: list[str], timestamp_col: str
) -> DataFrame:
    """Convert non-null predictions from ``score_with_rule`` to records with their ``source`` and a features struct."""
    return scored.filter("pred IS NOT NULL").select(
        *id_cols,
        F.col(timestamp_col).alias("timestamp"),
        "source",
        F.struct(*FEATURES).alias("features"),
        "pred",
        "proba_irrigar",
        F.col("regra").alias(RULE_FIELD),
    )


def build_prediction_log_entries(
    scored: DataFrame, model: Model, horizon: Column, accuracy: Column | None = None
) -> DataFrame:
    """Map scored aligned rows to the prediction log schema, without ids. Confidence and accuracy become percentages."""

    def to_percent(fraction: Column | None) -> Column:
        return (F.lit(fraction) * 100.0).cast("decimal(5,2)")

    return scored.select(
        "estufa_id",
        F.lit(IRRIGATION).alias("tipo_predicao"),
        F.col("bucket_ts").alias("timestamp_predicao"),
        horizon.alias("horizonte_horas"),
        F.col("pred").cast("string").alias("valor_predito"),
        to_percent(confidence("proba_irrigar")).alias("confianca"),
        F.to_json(F.struct(*model.metadata.features)).alias("features_utilizadas"),
        F.lit(model.metadata.version).alias("modelo_versao"),
        to_percent(accuracy).alias("acuracia_modelo"),
        SOIL_FEATURE,
        "proba_irrigar",
        needs_water(SOIL_FEATURE, model.metadata.umidade_solo_threshold).alias("regra"),
    )


def count_changed_predictions(
    df: DataFrame, old_model: Model, new_model: Model, tolerance: float = 1e-12
) -> DataFrame:
    """Compare two models and return a single row with ``rows_compared`` and ``rows_changed``.

    A row counts as changed if its predicted class differs or its probability differs by more than ``tolerance``.
    """
    baseline = old_model.score(df).select(
        *df.columns, F.struct("pred", "proba_irrigar").alias("before")
    )
    is_changed = F.expr("pred <> before.pred") | (
        F.expr("abs(proba_irrigar - before.proba_irrigar)") > tolerance
    )
    return new_model.score(baseline).agg(
        F.count("*").alias("rows_compared"),
        F.count_if(is_changed).alias("rows_changed"),
    )
