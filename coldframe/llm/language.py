"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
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
from coldframe.llm.corpus import select_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 16

_BUCKETS = 1 << BUCKET_BITS
_BATCH_BYTES = MEGABYTE // 4
_SPACE = ord(" ")


class LanguageModel(NamedTuple):
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: (
        np.ndarray
    )  # one row per language and one column per bucket; at most 64 MB


def fit_languages(documents: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model on the full text of every labeled document, adding ``smoothing`` to each n-gram count.

    Documents with a null ``lang`` are ignored. Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    examples = select_texts(documents, "lang").filter("lang IS NOT NULL")
    doc_counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    cells = examples.select("text", "lang").mapInArrow(
        partial(_count_ngrams, languages=list(doc_counts)), "cell long, count long"
    )
    cells = cells.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()

    counts = (
        np.bincount(cells["cell"], cells["count"], len(doc_counts) * _BUCKETS).reshape(
            -1, _BUCKETS
        )
        + smoothing
    )
    priors = np.array(list(doc_counts.values()), float)
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        list(doc_counts), np.log(priors / priors.sum()), log_probabilities
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's most likely language (``lang_pred``) and its posterior probability (``score``).

    Ties are broken alphabetically. A text that is null or has no letters is `UNDETERMINED` with score 0, as is every
    text if the model has no languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    return select_texts(documents).mapInArrow(
        partial(_identify_batches, shared=broadcast_model),
        "doc_id long, lang_pred string, score double",
    )


def _normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lowercased, space-padded texts, replacing non-letters with spaces."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [f"{text.lower()}{padding}" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = arrays.lengths_to_offsets(np.array([len(text) for text in padded]))
    return (
        np.where(np.strings.isalpha(code_points.view("U1")), code_points, _SPACE),
        offsets,
    )


def _ngram_cells(texts: pa.Array, row_indices: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield ``row * buckets + bucket`` for every n-gram containing a letter, using its text's row index."""
    code_points, offsets = _normalized_code_points(texts)
    row_starts = np.repeat(row_indices.astype(np.int64) * _BUCKETS, np.diff(offsets))
    hashes = np.zeros_like(code_points)
    has_letter = np.zeros(len(code_points), bool)
    for lag in range(MAX_NGRAM_LENGTH):
        lagged = np.roll(code_points, lag)
        hashes = (hashes ^ hashes >> 15 ^ lagged) * np.uint32(0x9E3779B1)
        has_letter |= lagged != _SPACE
        yield (row_starts + (hashes >> 32 - BUCKET_BITS))[has_letter]


def _count_ngrams(batches: Batches, languages: list[str]) -> Batches:
    counts = np.zeros(len(languages) * _BUCKETS, np.int64)
    for batch in arrays.rebatch_by_bytes(batches, _BATCH_BYTES):
        for cells in _ngram_cells(
            batch["text"], pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ):
            np.add.at(counts, cells, 1)
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})


def _identify_batches(batches: Batches, shared: Broadcast) -> Batches:
    model = LanguageModel(*shared.value)
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in arrays.rebatch_by_bytes(batches, _BATCH_BYTES):
        predictions, scores = _predict_languages(model, batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(predictions),
                "score": scores,
            }
        )


def _predict_languages(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Predict language indices and posteriors from sparse counts. Index ``len(model.languages)`` means undetermined."""
    n_languages = len(model.languages)
    if not n_languages:
        return np.full(len(texts), n_languages), np.zeros(len(texts))
    cells, counts = arrays.value_counts(
        np.concatenate(list(_ngram_cells(texts, np.arange(len(texts)))))
    )
    buckets = cells % _BUCKETS
    offsets = np.searchsorted(cells, np.arange(len(texts) + 1) * _BUCKETS)
    log_joint = np.array(
        [
            arrays.segment_sums(row[buckets] * counts, offsets)
            for row in model.log_probabilities
        ]
    )
    log_joint += model.log_priors[:, None]
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    has_letter = np.diff(offsets) > 0
    return np.where(has_letter, log_joint.argmax(axis=0), n_languages), np.where(
        has_letter, posterior, 0.0
    )
