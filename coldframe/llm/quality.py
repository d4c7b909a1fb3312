"""A quality classifier: ordinal regression with a cumulative logit link on hashed text features.

A single weight vector maps each text to a latent score, and ordered thresholds divide the scores into grades:
``P(grade >= g) = logistic(weights . features - threshold of g)`` (McCullagh, "Regression models for ordinal data",
1980).
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.llm import arrays
from coldframe.llm.arrays import MEGABYTE, Batches
from coldframe.llm.corpus import stored, select_texts, sample_training_labels
from coldframe.llm.optimize import logistic, minimize
from coldframe.llm.words import NOT_ALPHANUMERIC, WHITESPACE, hash_words, split_words
from coldframe.sources.scratch import scratch_scope

MAX_EXAMPLES = 20_000
MAX_ENTRIES = 5_000_000
BUCKET_BITS = 18

_BUCKETS = 1 << BUCKET_BITS
# Token shapes preserve punctuation and map uppercase letters to "A", digits to "0" and other letters to "a".
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


class QualityModel(NamedTuple):
    grades: np.ndarray  # ascending
    thresholds: np.ndarray  # ascending, one per grade except the lowest
    weights: np.ndarray


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(weights[self.buckets] * self.values, self.offsets)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.buckets,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            _BUCKETS,
        )


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    penalty: float = 0.02,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> QualityModel:
    """Fit a quality model on ``ratings(doc_id, grade)``, where grades are arbitrary integers and higher is better.

    Training uses a deterministic random sample of untruncated rated texts, capped at ``max_examples`` texts and
    ``max_entries`` non-zero features in total. Null grades are ignored; if a document has several, the highest is used.
    ``penalty`` is the L2 regularisation strength.
    """
    corpus = select_texts(documents)
    with scratch_scope(documents.sparkSession):
        sampled_labels = stored(
            sample_training_labels(corpus, ratings, "grade", max_examples)
        )
        schema = "doc_id long, label int, buckets array<int>, values array<float>"
        examples = corpus.join(F.broadcast(sampled_labels), "doc_id").mapInArrow(
            _featurize_batches, schema
        )
        examples = stored(examples.withColumn("draw", F.xxhash64("doc_id")))
        sizes = (
            examples.select("draw", F.size("buckets").alias("entries"))
            .toArrow()
            .sort_by("draw")
        )
        sample_keys = sizes["draw"].to_numpy()[
            np.cumsum(sizes["entries"].to_numpy()) <= max_entries
        ]
        train_table = (
            examples.filter(
                F.col("draw") <= int(sample_keys[-1])
                if len(sample_keys)
                else F.lit(False)
            )
            .toArrow()
            .sort_by("draw")
        )

    grades, levels = np.unique(train_table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(_BUCKETS))
    buckets, values = (
        train_table[name].combine_chunks() for name in ("buckets", "values")
    )
    features = _SparseFeatures(
        buckets.flatten().to_numpy(),
        values.flatten().to_numpy(),
        arrays.list_offsets(buckets),
    )
    params = minimize(
        partial(_loss_and_gradient, features, levels, penalty),
        np.zeros(_BUCKETS + len(grades) - 1),
        tolerance=1e-4,
    )
    return QualityModel(
        grades, _ordered_thresholds(params[_BUCKETS:]), params[:_BUCKETS]
    )


def score_quality(
    documents: DataFrame, model: QualityModel, min_grade: int
) -> DataFrame:
    """Return each document's ``expected_grade`` and ``score``, the probability that its grade is at least ``min_grade``.

    Empty and null texts are still scored, using only the length feature. A model trained on a single grade predicts it
    with probability 1; a model trained on no grades returns nulls.
    """
    score_fn = partial(
        _score_batches,
        shared=documents.sparkSession.sparkContext.broadcast(tuple(model)),
        min_grade=min_grade,
    )
    return select_texts(documents).mapInArrow(
        score_fn, "doc_id long, expected_grade double, score double"
    )


def _features(texts: pa.Array) -> _SparseFeatures:
    """Extract four L2-normalised groups of hashed features: words, token shapes, word frequencies and text length."""
    data, byte_offsets = arrays.to_byte_buffers(texts)
    shape_texts = arrays.to_string_array(
        np.frombuffer(data.tobytes().translate(_CHAR_SHAPE_TABLE), np.uint8),
        byte_offsets,
    )
    shapes, shape_offsets = split_words(shape_texts, WHITESPACE, fold_case=False)
    words, word_offsets = split_words(texts, NOT_ALPHANUMERIC)

    def count_hashed_features(
        group_id: int, rows: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        buckets = (
            arrays.mix64(arrays.mix64(keys.astype(np.uint64)) + np.uint64(group_id))
            >> 64 - BUCKET_BITS
        )
        return arrays.value_counts(rows << BUCKET_BITS | buckets.view(np.int64))

    word_coords, word_counts = count_hashed_features(
        0, arrays.parent_indices(word_offsets), hash_words(words)
    )
    feature_groups = [
        (word_coords, word_counts),
        count_hashed_features(
            1, arrays.parent_indices(shape_offsets), hash_words(shapes)
        ),
        count_hashed_features(2, word_coords >> BUCKET_BITS, np.log2(word_counts)),
        count_hashed_features(
            3, np.arange(len(texts)), np.log2(np.diff(word_offsets) + 1)
        ),
    ]
    frequencies = [
        counts / np.bincount(coords >> BUCKET_BITS, counts)[coords >> BUCKET_BITS]
        for coords, counts in feature_groups
    ]
    coords = np.concatenate([coords for coords, _ in feature_groups])
    order = arrays.stable_argsort(coords >> BUCKET_BITS)
    offsets = arrays.lengths_to_offsets(np.bincount(coords >> BUCKET_BITS))
    return _SparseFeatures(
        coords[order] % _BUCKETS,
        np.sqrt(np.concatenate(frequencies), dtype=np.float32)[order],
        offsets,
    )


def _featurize_batches(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_bytes(batches, MEGABYTE):
        buckets, values, offsets = _features(batch["text"])
        feature_columns = [
            arrays.to_list_array(entries, offsets)
            for entries in (buckets.astype(np.int32), values)
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["label"], *feature_columns],
            ["doc_id", "label", "buckets", "values"],
        )


def _ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then the log of each gap) to ascending thresholds."""
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _loss_and_gradient(
    features: _SparseFeatures, levels: np.ndarray, penalty: float, point: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the L2-regularised negative log-likelihood and its gradient.

    The probability of a level between the thresholds ``low`` and ``high`` is computed as
    ``logistic(x - low) * logistic(high - x) * (1 - exp(low - high))`` to avoid catastrophic cancellation.
    """
    weights = point[:_BUCKETS]
    threshold_params = point[_BUCKETS:]
    cutpoints = np.concatenate(
        [[-np.inf], _ordered_thresholds(threshold_params), [np.inf]]
    )
    gaps = np.exp(threshold_params[1:])
    latent_scores = features.times(weights)
    lower_logits = cutpoints[levels] - latent_scores
    upper_logits = latent_scores - cutpoints[levels + 1]
    interior_counts = np.bincount(levels)[1:-1]
    loss = (
        np.logaddexp(0, lower_logits).sum()
        + np.logaddexp(0, upper_logits).sum()
        - interior_counts @ np.log(-np.expm1(-gaps))
    )

    prob_below = logistic(lower_logits)
    prob_above = logistic(upper_logits)
    threshold_grad = (
        np.bincount(levels, prob_below)[1:] - np.bincount(levels, prob_above)[:-1]
    )
    threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1]
    threshold_param_grad[1:] = gaps * (
        threshold_param_grad[1:] - interior_counts / np.expm1(gaps)
    )
    weight_grad = features.transposed_times(prob_above - prob_below) + penalty * weights
    return loss + penalty / 2 * (weights @ weights), np.concatenate(
        [weight_grad, threshold_param_grad]
    )


def _score_batches(batches: Batches, shared: Broadcast, min_grade: int) -> Batches:
    model = QualityModel(*shared.value)
    cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    for batch in arrays.rebatch_by_bytes(batches, MEGABYTE):
        expected_grade = score = pa.nulls(len(batch), pa.float64())
        if len(model.grades):
            prob_at_least = logistic(
                _features(batch["text"]).times(model.weights) - cutpoints[:, None]
            )
            expected_grade = model.grades @ -np.diff(prob_at_least, axis=0)
            score = prob_at_least[np.searchsorted(model.grades, min_grade)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "expected_grade": expected_grade,
                "score": score,
            }
        )
