"""Tests for classification metrics, train/test splits and histograms against hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coldframe.domain import FEATURES, LABEL
from coldframe.ml.dataset import conform_features, feature_histograms
from coldframe.ml.split import (
    UnusableDatasetError,
    allocate_test_counts,
    stratified_split,
)
from coldframe.operators import evaluation
from tests.compare import assert_same_rows


def _make_predictions(spark, rows, schema="label int, pred int"):
    return spark.createDataFrame(rows, schema).withColumn("modelo_versao", F.lit("v"))


def test_classification_report_with_no_positive_predictions(spark):
    counts_df = evaluation.confusion_counts(
        _make_predictions(spark, [(0, 0)] * 27 + [(1, 0)])
    )
    report = evaluation.classification_report(counts_df).collect()
    assert {row.label: [round(value, 4) for value in row[2:]] for row in report} == {
        "0": [0.9643, 1.0, 0.9818, 27],
        "1": [0.0, 0.0, 0.0, 1],
        "macro avg": [0.4821, 0.5, 0.4909, 28],
        "weighted avg": [0.9298, 0.9643, 0.9468, 28],
    }


def test_confusion_matrix_includes_zero_count_cells(spark):
    counts_df = evaluation.confusion_counts(
        _make_predictions(spark, [(0, 0)] * 24 + [(1, 1)] * 2)
    )
    matrix_df = evaluation.confusion_matrix(counts_df).drop("modelo_versao")
    assert_same_rows(matrix_df, [(0, 0, 24), (0, 1, 0), (1, 0, 0), (1, 1, 2)])


def test_roc_auc_and_average_precision(spark):
    scored_df = _make_predictions(
        spark, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double"
    )
    metrics_df = (
        evaluation.compute_threshold_counts(scored_df)
        .select("auc", "average_precision")
        .distinct()
    )
    assert_same_rows(metrics_df, [(0.75, 5 / 6)])


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [((107, 2), (27, 1)), ((90, 11), (23, 3)), ((60, 40), (15, 10))],
)
def test_allocates_test_counts_by_largest_remainder(sizes, quotas):
    assert allocate_test_counts(dict(enumerate(sizes))) == dict(enumerate(quotas))


def _make_dataset(spark, n_wet: int, n_dry: int):
    columns = (
        "id % 4 AS estufa_id",
        "timestamp_seconds(id * 30) AS bucket_ts",
        f"int(id >= {n_wet}) AS {LABEL}",
    )
    return spark.range(n_wet + n_dry).selectExpr(*columns)


def test_stratified_split_is_exact_random_and_reproducible(spark):
    df = _make_dataset(spark, 9000, 1001)
    test_df = stratified_split(df).filter("split = 'test'")
    assert dict(test_df.groupBy(LABEL).count().collect()) == {0: 2251, 1: 250}
    for group_key in (
        F.col("estufa_id"),
        F.floor(F.unix_seconds("bucket_ts") / 30 / 2501),
    ):
        assert all(
            560 < count < 690
            for _, count in test_df.groupBy(group_key).count().collect()
        )
    reordered_df = df.orderBy(F.desc("bucket_ts")).repartition(3)
    assert_same_rows(stratified_split(reordered_df).filter("split = 'test'"), test_df)
    assert test_df.intersect(stratified_split(df, seed=7)).count() < 800


def test_single_row_class_falls_back_to_unstratified_split_with_warning(spark):
    with pytest.warns(UserWarning, match="not stratified"):
        assert (
            stratified_split(_make_dataset(spark, 9, 1))
            .filter("split = 'test'")
            .count()
            == 3
        )


@pytest.mark.parametrize(("wet", "complaint"), [(0, "empty"), (10, "only one class")])
def test_rejects_dataset_without_both_classes(spark, wet, complaint):
    with pytest.raises(UnusableDatasetError, match=complaint):
        stratified_split(_make_dataset(spark, wet, 0))


def test_histogram_bin_edges(spark):
    linear_col, constant_col, *other_cols = FEATURES
    df = spark.range(21).selectExpr(
        f"id * 0.07D AS {linear_col}",
        *[f"35D AS {name}" for name in (constant_col, *other_cols)],
    )
    bins = feature_histograms(df).orderBy("bin").collect()
    assert [row.n for row in bins if row.feature == linear_col] == [1] * 19 + [2]
    constant_bins = [row for row in bins if row.feature == constant_col]
    assert (
        constant_bins[0].lo,
        constant_bins[-1].hi,
        constant_bins[10].n,
        sum(row.n for row in constant_bins),
    ) == (34.5, 35.5, 21, 21)


def test_feature_column_takes_precedence_over_channel_column(spark):
    row = conform_features(
        spark.range(1).selectExpr("id", "1 AS luz", "2 AS luminosidade", "3 AS co2")
    ).first()
    assert row.asDict() == {
        "id": 0,
        **dict.fromkeys(FEATURES),
        "luminosidade": 2.0,
        "qualidade_ar_ppm": 3.0,
    }
