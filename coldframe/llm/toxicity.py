"""Toxicity scoring using the log-likelihood ratio of a toxic and a non-toxic language model."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldframe.llm import arrays
from coldframe.llm.arrays import MEGABYTE, Batches
from coldframe.llm.corpus import (
    deduplicate_by_key,
    sanitized_text,
    stored,
    select_texts,
    sample_training_labels,
)
from coldframe.llm.kneser_ney import (
    ClassModels,
    SmoothingConfig,
    fit_class_models,
    mean_log_likelihoods,
)
from coldframe.llm.optimize import logistic, minimize
from coldframe.llm.words import shingle_sets
from coldframe.sources.scratch import scratch_scope

MAX_EXAMPLES = 200_000
THRESHOLD = 0.5

# Log ratios beyond this many nats per token are log-scaled so that very short texts don't dominate the calibration.
_LOG_RATIO_SCALE = 0.01
_DEDUP_SHINGLE_WORDS = 5
_NUM_MINHASHES = 4


class ToxicityModel(NamedTuple):
    languages: ClassModels
    slope: float
    intercept: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> ToxicityModel:
    """Fit on the full text of up to ``max_examples`` documents labelled 0 or 1 in ``labels(doc_id, toxic)``.

    Null labels are ignored, conflicting labels resolve to toxic, and examples are approximately deduplicated within
    each label. If there are no toxic examples, the model scores every text 0.
    """
    corpus = select_texts(documents)
    spark = documents.sparkSession
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    )
    with scratch_scope(spark):
        sample = stored(
            sample_training_labels(corpus, binary_labels, "toxic", max_examples)
        )
        labelled = stored(corpus.join(F.broadcast(sample), "doc_id"))
        examples = labelled.join(
            F.broadcast(stored(_deduplicated_example_ids(labelled))), "doc_id"
        ).select("text", "label")
        languages = fit_class_models(examples, smoothing)
        scored = examples.select(
            "label", _class_log_likelihoods(spark, languages).alias("fit")
        )
        # The ratio is log-scaled, so rounding to two decimals leaves at most a few thousand bins to collect.
        bins = (
            scored.groupBy(F.round(_scaled_log_ratio(F.col("fit")), 2))
            .agg(F.count("*"), F.sum("label"))
            .collect()
        )
    return ToxicityModel(
        languages, *_fit_platt_scaling(*np.array(sorted(bins), float).reshape(-1, 3).T)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``score`` from 0 to 1 and the two per-token log-likelihoods it is derived from.

    The score estimates the probability that the text is toxic. Null texts and texts with no words score 0.
    """
    scored = select_texts(documents).select(
        "doc_id",
        _class_log_likelihoods(documents.sparkSession, model.languages).alias("fit"),
    )
    return scored.select(
        "doc_id",
        _toxicity_probability(F.col("fit"), model).alias("score"),
        F.col("fit.toxic").alias("toxic_log_likelihood"),
        F.col("fit.ordinary").alias("ordinary_log_likelihood"),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, keeping all columns. No text is shuffled."""
    log_likelihoods = _class_log_likelihoods(documents.sparkSession, model.languages)
    return deduplicate_by_key(documents).filter(
        _toxicity_probability(log_likelihoods, model) < threshold
    )


def _deduplicated_example_ids(examples: DataFrame) -> DataFrame:
    """Return the ids of examples that share no MinHash value with a lower-id example of the same label.

    Duplicates are not independent evidence: a hundred copies of one toxic text would make all its words look toxic.
    """

    def compute_minhashes(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_bytes(batches, MEGABYTE):
            shingles, offsets = shingle_sets(batch["text"], _DEDUP_SHINGLE_WORDS)
            has_words = np.diff(offsets) > 0
            rows = batch.select(["doc_id", "label"]).filter(has_words)
            for _ in range(_NUM_MINHASHES):
                shingles = arrays.mix64(shingles.view(np.uint64)).view(np.int64)
                yield rows.append_column(
                    "hash",
                    pa.array(np.minimum.reduceat(shingles, offsets[:-1][has_words])),
                )

    minhashes = examples.mapInArrow(
        compute_minhashes, "doc_id long, label int, hash long"
    )
    min_id_per_hash = minhashes.groupBy("label", "hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        min_id_per_hash.groupBy("doc_id")
        .count()
        .filter(F.col("count") == _NUM_MINHASHES)
        .select("doc_id")
    )


def _class_log_likelihoods(spark: SparkSession, languages: ClassModels) -> Column:
    broadcast_models = spark.sparkContext.broadcast(tuple(languages))

    @F.arrow_udf("ordinary double, toxic double, words long")
    def compute_log_likelihoods(text: pa.Array) -> pa.Array:
        results = []
        for batch in arrays.rebatch_by_bytes(
            [pa.record_batch({"text": text})], 4 * MEGABYTE
        ):
            means, word_counts = mean_log_likelihoods(
                ClassModels(*broadcast_models.value), batch["text"]
            )
            results.append(
                pa.StructArray.from_arrays(
                    [*means, word_counts], ["ordinary", "toxic", "words"]
                )
            )
        return pa.concat_arrays(results)

    return compute_log_likelihoods(sanitized_text())


def _scaled_log_ratio(log_likelihoods: Column) -> Column:
    return F.asinh(
        (log_likelihoods.toxic - log_likelihoods.ordinary) / _LOG_RATIO_SCALE
    )


def _toxicity_probability(log_likelihoods: Column, model: ToxicityModel) -> Column:
    return F.when(
        log_likelihoods.words > 0,
        1
        / (
            1
            + F.exp(-model.slope * _scaled_log_ratio(log_likelihoods) - model.intercept)
        ),
    ).otherwise(0.0)


def _fit_platt_scaling(
    log_ratios: np.ndarray, n_examples: np.ndarray, n_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep the slope finite for separable classes.

    A text that is equally likely under both models carries no evidence, so the intercept is capped at the prior log-odds.
    """
    if not n_toxic.any():
        return 0.0, -np.inf
    n_non_toxic = n_examples - n_toxic
    targets = n_toxic * (n_toxic.sum() + 1) / (n_toxic.sum() + 2) + n_non_toxic / (
        n_non_toxic.sum() + 2
    )

    def fit(design: np.ndarray, offset: float) -> list[float]:
        def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            logits = coefficients @ design + offset
            return n_examples @ np.logaddexp(0, logits) - targets @ logits, design @ (
                n_examples * logistic(logits) - targets
            )

        return minimize(
            loss_and_gradient, np.zeros(len(design)), tolerance=1e-10
        ).tolist()

    prior_logit = math.log((n_toxic.sum() + 1) / (n_non_toxic.sum() + 1))
    slope, intercept = fit(np.array([log_ratios, np.ones_like(log_ratios)]), 0.0)
    return (
        (slope, intercept)
        if intercept <= prior_logit
        else (*fit(np.array([log_ratios]), prior_logit), prior_logit)
    )
