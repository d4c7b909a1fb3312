"""A pair of interpolated Kneser-Ney bigram models, one per class, that pool their counts where the data is sparse.

Independently fitted models differ mostly by sampling noise, especially with imbalanced classes, so both start from the
pooled counts. An n-gram is reweighted towards a class only if the class distribution of the *documents* containing it
is significantly skewed. Otherwise a bigram uses the lift of its last word, and a word that of the words sharing its
prefix. Rare words map to their longest frequent prefix, and rare bigrams give all their mass to the backoff.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.llm import arrays
from coldframe.llm.arrays import MEGABYTE, Batches
from coldframe.llm.corpus import stored
from coldframe.llm.words import NOT_ALPHANUMERIC, count_words, split_words

BOUNDARY, UNKNOWN = 0, 1
TOKEN_BITS = 20

_TOKEN_MASK = (1 << TOKEN_BITS) - 1
# Sentinel context that marks unigram counts.
_ANY_CONTEXT = _TOKEN_MASK
_PREFIX_LENGTHS = range(8, 2, -1)
_PREFIX_MARKER = "-"
_MAX_WORD_LENGTH = 64
_COUNT_COLUMNS = ("uses", "positive_uses", "documents", "positive_documents")


class SmoothingConfig(NamedTuple):
    discount: float = 0.75
    min_word_count: int = 8  # rarer words map to their prefix
    min_bigram_count: int = 4
    evidence: float = (
        16.0  # G-test significance threshold; 16 corresponds to a p-value of about 1/16,000
    )
    family_ratio: float = (
        20.0  # minimum frequency ratio between classes for pooling words that share a prefix
    )
    max_tokens: int = (
        1 << 18
    )  # these two limit the model size; the rarest n-grams beyond the limits back off
    max_bigrams: int = 1 << 19


class ClassModels(NamedTuple):
    """Fitted bigram models. Probabilities are stored as natural logarithms, with one row each for classes 0 and 1."""

    vocabulary: dict[str, int]
    continuations: (
        np.ndarray
    )  # continuation probability of each token, used when backing off
    backoffs: np.ndarray  # backoff weight of each context
    bigrams: np.ndarray  # ascending keys: context << TOKEN_BITS | token
    bigram_probabilities: np.ndarray  # already interpolated


def fit_class_models(
    examples: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ClassModels:
    """Fit both models on all ``(text, label)`` rows. Labels must be 0 or 1."""
    if smoothing.max_tokens > _ANY_CONTEXT - 2:
        raise ValueError(f"max_tokens must be at most {_ANY_CONTEXT - 2}")
    vocabulary = _build_vocabulary(examples, smoothing)
    count_ngrams = partial(
        _count_ngrams,
        vocabulary=examples.sparkSession.sparkContext.broadcast(vocabulary),
    )
    counts = examples.mapInArrow(
        count_ngrams, ", ".join(f"{name} long" for name in ("key", *_COUNT_COLUMNS))
    )
    counts = stored(
        counts.groupBy("key").agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )

    is_unigram = F.shiftright("key", TOKEN_BITS) == _ANY_CONTEXT
    tokens = counts.groupBy(F.col("key").bitwiseAND(_TOKEN_MASK).alias("token")).agg(
        F.count_if(~is_unigram).alias("contexts"),
        *(
            F.sum(F.when(is_unigram, F.col(name))).alias(name)
            for name in _COUNT_COLUMNS
        ),
    )
    frequent_bigrams = counts.filter(
        ~is_unigram & (F.col("uses") >= smoothing.min_bigram_count)
    )
    bigrams = frequent_bigrams.orderBy(F.desc("uses"), "key").limit(
        smoothing.max_bigrams
    )
    return _estimate_class_models(
        vocabulary, tokens.toArrow(), bigrams.toArrow().sort_by("key"), smoothing
    )


def log_probabilities(models: ClassModels, keys: np.ndarray) -> np.ndarray:
    """Return per-class log-probabilities of a token given its context, for keys ``context << TOKEN_BITS | token``."""
    result = models.backoffs.take(
        keys >> TOKEN_BITS, axis=1
    ) + models.continuations.take(keys & _TOKEN_MASK, axis=1)
    bigram_indices = arrays.find(models.bigrams, keys)
    seen = np.flatnonzero(bigram_indices >= 0)
    result[:, seen] = models.bigram_probabilities.take(bigram_indices[seen], axis=1)
    return result


def mean_log_likelihoods(
    models: ClassModels, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-class mean token log-likelihood (including the end token) and its word count."""
    keys, offsets = _bigram_keys(texts, models.vocabulary)
    totals = np.array(
        [arrays.segment_sums(row, offsets) for row in log_probabilities(models, keys)]
    )
    return totals / np.diff(offsets), np.diff(offsets) - 1


def _build_vocabulary(
    examples: DataFrame, smoothing: SmoothingConfig
) -> dict[str, int]:
    """Assign token ids to frequent words and to prefixes that are frequent among the remaining words."""
    word = F.col("word")
    is_frequent = F.col("count") >= smoothing.min_word_count
    prefixes = [
        F.when(
            F.length(word) >= length,
            F.concat(word.substr(1, length), F.lit(_PREFIX_MARKER)),
        )
        for length in _PREFIX_LENGTHS
    ]
    candidates = F.when(
        is_frequent & (F.length(word) <= _MAX_WORD_LENGTH), F.array(word)
    ).otherwise(F.array(*prefixes))
    word_counts = count_words(
        examples, partial(split_words, separators=NOT_ALPHANUMERIC)
    )
    tokens = word_counts.select(F.explode(candidates).alias("token"), "count").dropna()
    tokens = (
        tokens.groupBy("token").agg(F.sum("count").alias("count")).filter(is_frequent)
    )
    top_tokens = (
        tokens.orderBy(F.desc("count"), "token")
        .limit(smoothing.max_tokens)
        .toArrow()["token"]
    )
    return {
        token: token_id
        for token_id, token in enumerate(top_tokens.to_pylist(), start=UNKNOWN + 1)
    }


def _bigram_keys(
    texts: pa.Array, vocabulary: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    def lookup_prefix(word: str) -> int:
        for length in _PREFIX_LENGTHS:
            if token_id := vocabulary.get(word[:length] + _PREFIX_MARKER):
                return token_id
        return UNKNOWN

    words, offsets = split_words(texts, NOT_ALPHANUMERIC)
    encoded = words.dictionary_encode()
    token_ids = np.array(
        [
            vocabulary.get(word) or lookup_prefix(word)
            for word in encoded.dictionary.to_pylist()
        ],
        np.int64,
    )
    tokens = np.insert(token_ids[encoded.indices.to_numpy()], offsets[1:], BOUNDARY)
    return np.roll(tokens, 1) << TOKEN_BITS | tokens, offsets + np.arange(len(offsets))


def _count_ngrams(batches: Batches, vocabulary: Broadcast) -> Batches:
    for batch in arrays.rebatch_by_bytes(batches, 4 * MEGABYTE):
        bigrams, offsets = _bigram_keys(batch["text"], vocabulary.value)
        doc_indices = arrays.parent_indices(offsets)
        labels = batch["label"].to_numpy().astype(np.int64)
        for keys in (bigrams, bigrams | _ANY_CONTEXT << TOKEN_BITS):
            key_doc_pairs, freqs = arrays.value_counts(keys * len(batch) + doc_indices)
            keys, positive = (
                key_doc_pairs // len(batch),
                labels[key_doc_pairs % len(batch)],
            )
            run_starts = arrays.run_offsets(keys)[:-1]
            counts = [
                np.add.reduceat(values, run_starts)
                for values in (freqs, freqs * positive, np.ones_like(freqs), positive)
            ]
            yield pa.record_batch([keys[run_starts], *counts], ["key", *_COUNT_COLUMNS])


def _estimate_class_models(
    vocabulary: dict[str, int],
    tokens: pa.Table,
    bigrams: pa.Table,
    smoothing: SmoothingConfig,
) -> ClassModels:
    vocab_size = len(vocabulary) + 2
    token_counts = np.array(
        [
            np.bincount(tokens["token"], tokens[name], vocab_size)
            for name in _COUNT_COLUMNS
        ],
        float,
    )
    bigram_counts = np.array(
        [bigrams[name].to_numpy() for name in _COUNT_COLUMNS], float
    )
    keys = bigrams["key"].to_numpy()
    context = keys >> TOKEN_BITS
    token = keys & _TOKEN_MASK
    corpus_totals = token_counts.sum(axis=1)
    token_lifts = _token_lifts(vocabulary, token_counts, smoothing)

    continuation_counts = np.bincount(tokens["token"], tokens["contexts"], vocab_size)
    uniform_mass = (
        smoothing.discount * max(np.count_nonzero(continuation_counts), 1) / vocab_size
    )
    continuations = token_lifts * (
        np.maximum(continuation_counts - smoothing.discount, 0) + uniform_mass
    )
    continuations /= continuations.sum(axis=1, keepdims=True)

    is_significant = _is_significant(bigram_counts, corpus_totals, smoothing.evidence)
    weighted_counts = bigram_counts[0] * np.where(
        is_significant,
        _class_lifts(bigram_counts, corpus_totals),
        token_lifts[:, token],
    )
    discounted = np.maximum(weighted_counts - smoothing.discount, 0)
    pruned_counts = np.maximum(token_counts[0], 1) - np.bincount(
        context, bigram_counts[0], vocab_size
    )
    context_totals = pruned_counts + np.array(
        [np.bincount(context, row, vocab_size) for row in weighted_counts]
    )
    backoffs = (
        1
        - np.array([np.bincount(context, row, vocab_size) for row in discounted])
        / context_totals
    )
    interpolated = (
        discounted / context_totals[:, context]
        + backoffs[:, context] * continuations[:, token]
    )
    return ClassModels(
        vocabulary, np.log(continuations), np.log(backoffs), keys, np.log(interpolated)
    )


def _split_counts_by_class(total, positive) -> np.ndarray:
    return np.array([total - positive, positive])


def _is_significant(
    counts: np.ndarray, totals: np.ndarray, threshold: float
) -> np.ndarray:
    """Run a G-test comparing each n-gram's per-class document counts with the distribution over all n-grams."""
    class_proportions = (_split_counts_by_class(*totals[2:])[:, None] + 0.5) / (
        totals[2] + 1
    )
    observed = _split_counts_by_class(*counts[2:])
    expected = class_proportions * np.maximum(counts[2], 1)
    return (
        2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
        >= threshold
    )


def _class_lifts(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each n-gram's lift: the ratio of its frequency in each class to its overall frequency."""
    class_proportions = (_split_counts_by_class(*totals[:2])[:, None] + 0.5) / (
        totals[0] + 1
    )
    return (_split_counts_by_class(*counts[:2]) / class_proportions + 1) / (
        counts[0] + 1
    )


def _token_lifts(
    vocabulary: dict[str, int], counts: np.ndarray, smoothing: SmoothingConfig
) -> np.ndarray:
    """Compute per-class token lifts, pooling non-significant tokens by shared prefix, longest first."""
    totals = counts.sum(axis=1)
    token_strings = pa.array(["", "", *vocabulary])
    is_assigned = _is_significant(counts, totals, smoothing.evidence)
    lifts = np.where(is_assigned, _class_lifts(counts, totals), 1.0)
    for length in _PREFIX_LENGTHS:
        prefix_ids = (
            pc.utf8_slice_codeunits(token_strings, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        pooled_counts = np.array(
            [np.bincount(prefix_ids, row * ~is_assigned)[prefix_ids] for row in counts]
        )
        pooled_lifts = _class_lifts(pooled_counts, totals)
        # A document may count for several pooled tokens, which inflates significance, so also require a large ratio.
        meets_ratio = pooled_lifts.max(
            axis=0
        ) >= smoothing.family_ratio * pooled_lifts.min(axis=0)
        use_pooled = (
            ~is_assigned
            & meets_ratio
            & _is_significant(pooled_counts, totals, smoothing.evidence)
        )
        lifts[:, use_pooled] = pooled_lifts[:, use_pooled]
        is_assigned |= use_pooled
    return lifts
