"""Test that batched random forest scoring exactly matches Spark ML's predictions."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from coldframe.domain import FEATURES, LABEL
from coldframe.ml import fitting
from coldframe.ml.fitting import ForestSize
from coldframe.ml.split import fold_number
from coldframe.sources.scratch import materialize
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic rows with noisy labels, which produce deep trees with impure leaves."""
    feature_cols = [
        F.pmod(F.hash("id", F.lit(name)), F.lit(100)).cast("double").alias(name)
        for name in FEATURES
    ]
    key_cols = F.expr("id % 7 AS estufa_id"), F.timestamp_seconds("id").alias(
        "bucket_ts"
    )
    features_df = spark.range(600).select(*key_cols, *feature_cols)
    return materialize(
        features_df.withColumn(
            LABEL, F.expr("int(umidade_solo + pmod(hash(bucket_ts), 60) < 70)")
        )
    )


def test_bulk_scoring_matches_standard_scoring_without_calling_transform(
    rows, monkeypatch
):
    model = fitting.fit_forest(
        fitting.repartition_for_training(rows), ForestSize(12, 6)
    )
    incomplete_df = rows.drop("luminosidade").withColumn(
        "umidade_ar", F.expr("if(estufa_id = 3, NULL, umidade_ar)")
    )
    expected = model.score(incomplete_df).orderBy("bucket_ts").collect()
    monkeypatch.setattr(
        model.classifier,
        "transform",
        lambda *_: pytest.fail("the forest went row by row"),
    )
    assert model.score_in_bulk(incomplete_df).orderBy("bucket_ts").collect() == expected
    assert model.score_in_bulk(incomplete_df.filter("estufa_id < 0")).collect() == []


def test_bulk_scoring_matches_standard_scoring_for_other_classifiers(rows):
    model = fitting.fit_linear_svm(fitting.repartition_for_training(rows))
    assert_same_rows(model.score_in_bulk(rows), model.score(rows))


def test_cross_validation_reuses_deepest_forests_and_matches_separate_fits(
    rows, monkeypatch
):
    df = fitting.repartition_for_training(rows)
    sizes = [ForestSize(3, 2), ForestSize(3, 7), ForestSize(6, 4), ForestSize(6, 7)]
    expected = dict.fromkeys(sizes, 0)
    original_fit = fitting._grow
    fitted_sizes = []
    for fold in range(2):
        is_held_out = fold_number(2) == fold
        preprocessed_df = PipelineModel(
            fitting._fit_forest_preprocessors(df.filter(~is_held_out), FEATURES)
        ).transform(df)
        for size in sizes:
            predictions_df = original_fit(
                preprocessed_df.filter(~is_held_out), size
            ).transform(preprocessed_df.filter(is_held_out))
            expected[size] += predictions_df.filter(
                F.col("prediction") == F.col(LABEL)
            ).count()

    monkeypatch.setattr(
        fitting,
        "_grow",
        lambda train_df, size: fitted_sizes.append(size)
        or original_fit(train_df, size),
    )
    assert fitting.cross_validate(df, sizes, folds=2) == expected
    assert sorted(fitted_sizes) == [ForestSize(3, 7)] * 2 + [ForestSize(6, 7)] * 2
