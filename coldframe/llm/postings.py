"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a single table, split into *segments* of a few megabytes of whole documents. It has one row per segment and
term, with delta-encoded positions, and one directory row per segment. Building it requires no shuffle, and even the
most frequent word's posting list is bounded by the segment size. Write it to storage to reuse it across searches.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.llm import arrays
from coldframe.llm.arrays import MEGABYTE, Batches
from coldframe.llm.corpus import stored, select_texts
from coldframe.llm.words import (
    ALPHANUMERIC_WORD,
    NOT_ALPHANUMERIC,
    lower_ascii,
    split_words,
)
from coldframe.operators.joins import lookup_join

SEGMENT_BYTES = 8 * MEGABYTE
BLOCK_TERMS = 1 << 20

_DIRECTORY_TERM = ""
_INDEX_SCHEMA = "segment long, term string, frequency int, gaps binary, doc_ids array<long>, doc_lengths array<long>"
_POSITION_BITS = 32
_CHUNK_SIZE = 1 << 20


class _PostingLists(NamedTuple):
    """One segment's posting lists for the query terms, plus a trailing empty list for all other terms."""

    keys: (
        np.ndarray
    )  # list_id << _POSITION_BITS | position, ascending, ending with a sentinel larger than any key
    offsets: np.ndarray

    def next_position(
        self, list_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each list's first position at or after ``min_positions``, or a value far past the segment if none."""
        base = list_ids << _POSITION_BITS
        return self.keys[np.searchsorted(self.keys, base + min_positions)] - base


def extract_terms(text: Column) -> Column:
    """Tokenize a text into index terms: runs of letters and digits, with A-Z lowercased."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(ALPHANUMERIC_WORD), 0)


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of every text. A text that is null or has no words appears only in the directory row."""

    def index_segments(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_bytes(batches, segment_bytes):
            yield _build_segment(batch)

    return select_texts(documents).mapInArrow(index_segments, _INDEX_SCHEMA)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_words)`` for every indexed document."""
    directories = index.filter(F.col("term") == _DIRECTORY_TERM)
    return directories.select(F.inline(F.arrays_zip("doc_ids", "doc_lengths"))).toDF(
        "doc_id", "n_words"
    )


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Return ``(doc_id, phrase_id, start, end)`` for every match of ``phrases(phrase_id, terms)``; ids must be unique.

    A match starts at a phrase's first term and contains the remaining terms in order, with at most ``slop`` extra words
    in between; it ends as early as possible. Positions are 0-based word offsets, ``end`` is exclusive, and matches never
    span documents. An empty phrase matches nothing. Each task searches one segment for about ``block_terms`` terms.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    phrases = (
        phrases.select(F.col("phrase_id").cast("long"), "terms")
        .dropna()
        .filter(F.size("terms") > 0)
    )
    n_blocks = math.ceil(
        (phrases.agg(F.sum(F.size("terms"))).first()[0] or 1) / block_terms
    )
    phrases = phrases.withColumn("block", F.pmod(F.hash("phrase_id"), F.lit(n_blocks)))
    query_terms = stored(
        phrases.select(
            "block", F.explode(F.array_append("terms", _DIRECTORY_TERM)).alias("term")
        ).distinct()
    )
    posting_lists = stored(lookup_join(index, query_terms, "term", spread=["segment"]))

    # Route each phrase only to the segments that contain its rarest term.
    term_totals = (
        posting_lists.groupBy("term", "block")
        .agg(F.sum("frequency").alias("total"))
        .drop("block")
        .distinct()
    )
    phrase_terms = lookup_join(
        phrases.select("phrase_id", F.explode("terms").alias("term")),
        term_totals,
        "term",
        "left",
        ["phrase_id"],
    )
    rarest_terms = (
        phrase_terms.fillna({"total": 0})
        .groupBy("phrase_id")
        .agg(F.min(F.struct("total", "term"))["term"].alias("term"))
    )
    keyed_phrases = stored(phrases.join(rarest_terms, "phrase_id"))
    probes = lookup_join(
        posting_lists.select("segment", "term").distinct(),
        keyed_phrases,
        "term",
        spread=["segment"],
    )

    def search_segment(postings: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_segment(postings, queries, slop)

    queries = probes.selectExpr(
        "segment AS sought_segment", "block AS sought_block", "phrase_id", "terms"
    )
    cogrouped = posting_lists.groupBy("segment", "block").cogroup(
        queries.groupBy("sought_segment", "sought_block")
    )
    return cogrouped.applyInArrow(
        search_segment, "doc_id long, phrase_id long, start long, end long"
    )


def _build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build one segment's directory row and postings, using its first document's id as the segment id."""
    words, doc_offsets = split_words(batch["text"], NOT_ALPHANUMERIC)
    encoded = words.dictionary_encode()
    frequencies = np.append(0, np.bincount(encoded.indices.to_numpy()))
    positions = arrays.stable_argsort(encoded.indices.to_numpy())
    offsets = arrays.lengths_to_offsets(frequencies)
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[1:-1]] = positions[offsets[1:-1]]
    directory_offsets = np.append(0, np.full(len(frequencies), len(batch)))
    return pa.record_batch(
        {
            "segment": pa.repeat(batch["doc_id"][0], len(frequencies)),
            "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), encoded.dictionary]),
            "frequency": frequencies.astype(np.int32),
            "gaps": arrays.encode_varints(gaps, offsets),
            "doc_ids": arrays.to_list_array(batch["doc_id"], directory_offsets),
            "doc_lengths": arrays.to_list_array(
                np.diff(doc_offsets), directory_offsets
            ),
        }
    )


def _decode_posting_lists(encoded_gaps: pa.Array) -> _PostingLists:
    gaps, offsets = arrays.decode_varints(encoded_gaps)
    prefix_sums = arrays.lengths_to_offsets(gaps)
    list_ids = arrays.parent_indices(offsets)
    keys = (
        (list_ids << _POSITION_BITS) + prefix_sums[1:] - prefix_sums[offsets[list_ids]]
    )
    return _PostingLists(
        np.append(keys, len(offsets) << _POSITION_BITS), np.append(offsets, offsets[-1])
    )


def _search_segment(postings: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    posting_lists = _decode_posting_lists(postings["gaps"].combine_chunks())
    phrases = queries["terms"].combine_chunks()
    list_ids = pc.index_in(phrases.flatten(), postings["term"].combine_chunks())
    terms = list_ids.fill_null(len(postings)).to_numpy().astype(np.int64)
    phrase_offsets = arrays.list_offsets(phrases)
    frequencies = np.diff(posting_lists.offsets)[terms]
    frequency_order = np.lexsort((frequencies, arrays.parent_indices(phrase_offsets)))

    match_chunks = [np.zeros((3, 0), np.int64)]
    for chunk in arrays.slices_by_size(
        frequencies[frequency_order[phrase_offsets[:-1]]] * (slop + 1), _CHUNK_SIZE
    ):
        phrase, start = _intersect_postings(
            posting_lists,
            terms,
            phrase_offsets,
            frequency_order,
            np.arange(chunk.start, chunk.stop),
            slop,
        )
        match_chunks.append(
            _match_ordered_terms(
                posting_lists, terms, phrase_offsets, phrase, start, slop
            )
        )
    phrase, start, end = np.concatenate(match_chunks, axis=1)

    directory = postings.filter(pc.equal(postings["term"], _DIRECTORY_TERM))
    doc_ids, doc_lengths = (
        pc.list_flatten(directory[name]).to_numpy()
        for name in ("doc_ids", "doc_lengths")
    )
    doc_offsets = arrays.lengths_to_offsets(doc_lengths)
    doc_indices = np.searchsorted(doc_offsets, start, "right") - 1
    matches = {
        "doc_id": doc_ids[doc_indices],
        "phrase_id": queries["phrase_id"].to_numpy()[phrase],
        "start": start - doc_offsets[doc_indices],
        "end": end - doc_offsets[doc_indices],
    }
    return pa.table(matches).filter(pa.array(end <= doc_offsets[doc_indices + 1]))


def _intersect_postings(
    posting_lists: _PostingLists,
    terms: np.ndarray,
    phrase_offsets: np.ndarray,
    frequency_order: np.ndarray,
    phrases: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate starts by intersecting each phrase's posting lists, shifted back by term offset, rarest first."""
    rarest = frequency_order[phrase_offsets[phrases]]
    counts = np.diff(posting_lists.offsets)[terms[rarest]]
    positions = posting_lists.keys[
        arrays.concat_ranges(posting_lists.offsets[terms[rarest]], counts)
    ] % (1 << _POSITION_BITS)
    starts = (positions - np.repeat(rarest - phrase_offsets[phrases], counts))[
        :, None
    ] - np.arange(slop + 1)
    candidates, _ = arrays.value_counts(
        ((np.repeat(phrases, counts)[:, None] << _POSITION_BITS) + starts)[starts >= 0]
    )
    phrase, start = np.divmod(candidates, 1 << _POSITION_BITS)

    rank = 1
    while rank < np.diff(phrase_offsets)[phrase].max(initial=0):
        term_index = frequency_order[
            np.minimum(phrase_offsets[phrase] + rank, phrase_offsets[phrase + 1] - 1)
        ]
        expected_position = start + term_index - phrase_offsets[phrase]
        within_slop = (
            posting_lists.next_position(terms[term_index], expected_position)
            <= expected_position + slop
        )
        phrase = phrase[within_slop]
        start = start[within_slop]
        rank = rank + 1
    return phrase, start


def _match_ordered_terms(
    posting_lists: _PostingLists,
    terms: np.ndarray,
    phrase_offsets: np.ndarray,
    phrase: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Return an array with phrase, start and end rows for the candidates whose terms occur in order within ``slop``."""
    matches = np.array([phrase, start, start])
    term_offset = 0
    while (mask := np.diff(phrase_offsets)[matches[0]] > term_offset).any():
        phrase, start, end = matches[:, mask]
        position = posting_lists.next_position(
            terms[phrase_offsets[phrase] + term_offset], end
        )
        matches[2, mask] = position + 1
        mask[mask] = position > start + term_offset + (slop if term_offset else 0)
        matches = matches[:, ~mask]
        term_offset = term_offset + 1
    return matches
