"""Vectorized word tokenization of text batches, without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.llm import arrays
from coldframe.llm.arrays import MEGABYTE, Batches, mix64

# Word separator bytes. All are ASCII, so they never split a multi-byte character.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Regex matching words delimited by `NOT_ALPHANUMERIC`, for use with Spark's built-in functions.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CODE_BYTES = 4

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_word_boundaries(
    content: bytes, text_offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each word's first and last byte in concatenated texts delimited by ``text_offsets``."""
    is_word_byte = np.frombuffer(
        content.translate(bytes(code not in separators for code in range(256))), bool
    )
    # True where a byte belongs to the same word as the previous byte.
    continues_word = np.zeros(len(content) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    return np.flatnonzero(is_word_byte > continues_word[:-1]), np.flatnonzero(
        is_word_byte > continues_word[1:]
    )


def split_words(
    texts: pa.Array, separators: bytes, fold_case: bool = True
) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of all words and each text's offset into it. Case folding only lowercases A-Z."""
    data, text_offsets = arrays.to_byte_buffers(texts)
    content = data.tobytes()
    starts, ends = find_word_boundaries(content, text_offsets, separators)
    word_bytes = np.frombuffer(
        content.translate(_LOWER_CASE if fold_case else None, separators), np.uint8
    )
    return arrays.to_string_array(
        word_bytes, arrays.lengths_to_offsets(ends - starts + 1)
    ), np.searchsorted(starts, text_offsets)


def count_words(
    corpus: DataFrame, tokenize: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
) -> DataFrame:
    """Return ``(word, count)`` for the ``text`` column. Counts are pre-aggregated per batch before Spark sums them."""

    def count_batch_words(batches: Batches) -> Batches:
        for batch in batches:
            word_chunks = [
                tokenize(sub_batch["text"])[0]
                for sub_batch in arrays.rebatch_by_bytes([batch], MEGABYTE)
            ]
            word_counts = pa.chunked_array(word_chunks, pa.string()).value_counts()
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    partial_counts = corpus.select("text").mapInArrow(
        count_batch_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing eight bytes at a time."""
    data, offsets = arrays.to_byte_buffers(words)
    chunks = arrays.sliding_uint64(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    hashes = _hash_chunks(chunks[starts], lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, n_tail_chunks)
    chunk_offsets = 8 * arrays.concat_ranges(1, n_tail_chunks)
    tail_hashes = _hash_chunks(
        chunks[starts[word_indices] + chunk_offsets],
        lengths[word_indices] - chunk_offsets,
    )
    hashes[long_word_indices] += np.add.reduceat(
        tail_hashes, arrays.lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes


def _hash_chunks(chunks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    masked_chunks = chunks & _BYTE_PREFIX_MASKS.take(remaining_bytes, mode="clip")
    return mix64(mix64(mix64(masked_chunks) + remaining_bytes.view(np.uint64)))


def encode_word_hashes(texts: pa.Array) -> pa.BinaryArray:
    """Encode each text as a sequence of word hashes of `CODE_BYTES` bytes each, ignoring whitespace."""
    words, offsets = split_words(texts, WHITESPACE, fold_case=False)
    return arrays.to_string_array(
        hash_words(words).astype(f"<u{CODE_BYTES}"), CODE_BYTES * offsets, pa.binary()
    )


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes in a flat array, and each text's offset into it.

    A text with at least one word but fewer than ``n`` is padded to a single n-gram.
    """
    words, offsets = split_words(texts, WHITESPACE)
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(n - word_counts, 0), 0)
    hashes = np.insert(hash_words(words), np.repeat(offsets[1:], padding), 0)
    shingles = hashes
    for shift in range(1, n):
        shingles = arrays.mix64(shingles[:-1]) + hashes[shift:]

    shingle_counts = np.maximum(word_counts + padding - n + 1, 0)
    shingles = shingles[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
        )
    ].view(np.int64)
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)
