"""Exact substring deduplication using a run-length Burrows-Wheeler index that is sharded by content.

A *window* is any ``min_bytes`` consecutive bytes of a text, and its *anchor* (minimizer) is the smallest hash of its
fixed-length substrings. Equal windows have equal anchors, so partitioning by anchor lets each shard be indexed
independently. Adjacent windows usually share an anchor and are grouped into one *fragment*.

1. Texts are split into fragments, and only the fragments' fingerprints are shuffled. A fragment whose anchor occurs
   nowhere else can't contain a repeat, so most of a corpus is never indexed.
2. Identical fragments are indexed once, with their rows weighted by the number of copies.
3. Each shard's matching statistics identify its long matches, which are then joined back to every occurrence.

To avoid skew, an anchor shared by too many distinct fragments is never sent to a single task. Its fragments are split
again with longer anchors; in the worst case the anchor is the whole window, so all windows that share it are identical.

Word-level repeats are found by the same search, using per-word hash codes as the symbols instead of bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldframe.llm import arrays
from coldframe.llm.arrays import MEGABYTE, Batches
from coldframe.llm.corpus import (
    deduplicate_by_key,
    stored,
    materialize_result,
    select_texts,
)
from coldframe.llm.run_length_index import build_index, matching_statistics
from coldframe.llm.words import (
    CODE_BYTES,
    WHITESPACE,
    encode_word_hashes,
    find_word_boundaries,
)
from coldframe.operators.joins import lookup_join, prefilter, sparse_join

MIN_BYTES = 400
# This many words of typical prose is about 320 bytes, so the byte threshold alone misses many such passages.
MIN_WORDS = 51

_ALLOWED_MIN_BYTES = range(32, 100_001)
_ALLOWED_MIN_WORDS = range(8, 25_001)
# Both sizes keep a task's arrays within the CPU cache.
_FRAGMENT_BATCH_BYTES = MEGABYTE // 16
_SHARD_BYTES = MEGABYTE // 4
_RESPLIT_FACTOR = 8


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    min_words: int | None = None,
    crowd_bytes: int = MEGABYTE,
) -> DataFrame:
    """Return ``(doc_id, start, end)`` for each maximal span covered by repeated substrings of at least ``min_bytes``.

    A substring is repeated if it also starts at any other position, in the same text or another. Occurrences may
    overlap, and all are reported, including the first. Offsets are zero-based UTF-8 byte offsets with an exclusive end.
    Null, empty and short texts have no spans. ``crowd_bytes`` is the skew threshold: the maximum number of bytes that
    one anchor may send to a task. It never affects the result.

    If ``min_words`` is set, repeated sequences of that many words are also included, regardless of their byte length
    or the whitespace between words. So is whitespace between two such sequences, or between one and either end of its
    text.
    """
    if min_bytes not in _ALLOWED_MIN_BYTES:
        raise ValueError(
            f"min_bytes must be from {_ALLOWED_MIN_BYTES[0]} to {_ALLOWED_MIN_BYTES[-1]}"
        )
    if min_words is not None:
        _check_min_words(min_words)
    if crowd_bytes > MEGABYTE:
        raise ValueError(f"crowd_bytes must be at most {MEGABYTE}")
    strings = _to_binary_strings(documents)
    spark = documents.sparkSession
    spans = materialize_result(
        spark, lambda: _merge_spans(_find_long_matches(strings, min_bytes, crowd_bytes))
    )
    if min_words is None:
        return spans
    return materialize_result(
        spark,
        lambda: _merge_spans(
            _word_matches(strings, min_words, crowd_bytes).union(spans)
        ),
    )


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``(doc_id, start, end)`` for each maximal span covered by repeated passages of at least ``min_words``.

    Byte length and the whitespace between words are ignored. All occurrences are reported, in the same text or
    another. Offsets are zero-based word offsets with an exclusive end.
    """
    _check_min_words(min_words)
    strings = _to_binary_strings(documents)
    return materialize_result(
        documents.sparkSession, lambda: _word_spans(strings, min_words, MEGABYTE)
    )


def strip_repeated_bytes(
    documents: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Return each document's ``n_bytes``, sorted ``spans`` from `find_repeated_spans`, and remaining bytes as ``kept``.

    A span may begin or end inside a multi-byte character, so ``kept`` is binary. A null text has 0 bytes.
    """
    corpus = select_texts(documents)
    with_spans = sparse_join(
        corpus,
        _collect_spans(find_repeated_spans(corpus, min_bytes, min_words)),
        "doc_id",
    )
    remaining_bytes = F.coalesce(
        _without_spans(whole_characters=False), F.col("text").cast("binary")
    )
    n_bytes = F.octet_length("text").cast("long")
    spans = F.coalesce("spans", F.array())
    return with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        remaining_bytes.alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove repeated spans from each document's ``text``, preserving all other columns.

    Characters only partly covered by a span are kept intact. Texts without spans, including nulls, are unchanged.
    Documents whose entire text is repeated are dropped.
    """
    unique_docs = deduplicate_by_key(documents)
    spans = _collect_spans(find_repeated_spans(unique_docs, min_bytes, min_words))
    with_spans = sparse_join(
        unique_docs.select("doc_id", F.struct("*").alias("row")), spans, "doc_id"
    )
    with_spans = with_spans.withColumn("text", F.make_valid_utf8("row.text"))
    is_fully_repeated = F.exists(
        "spans", lambda span: span.end - span.start == F.octet_length("text")
    )
    remaining_text = F.coalesce(
        _without_spans(whole_characters=True).cast("string"), "row.text"
    )
    updated_row = F.col("row").withField("text", remaining_text).alias("row")
    return (
        with_spans.filter(F.isnull("spans") | ~is_fully_repeated)
        .select(updated_row)
        .select("row.*")
    )


def _check_min_words(min_words: int) -> None:
    if min_words not in _ALLOWED_MIN_WORDS:
        raise ValueError(
            f"min_words must be from {_ALLOWED_MIN_WORDS[0]} to {_ALLOWED_MIN_WORDS[-1]}"
        )


def _to_binary_strings(documents: DataFrame) -> DataFrame:
    return select_texts(documents).select(
        F.col("doc_id").alias("key"),
        F.col("text").cast("binary").alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _without_spans(whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside ``spans``. Texts without spans yield null and are never sent to Python."""

    def strip_spans(data: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(data),
        ]
        for i in range(len(boundaries) if whole_characters else 0):
            while boundaries[i] < len(data) and data[boundaries[i]] & 0xC0 == 0x80:
                boundaries[i] += 1 if i % 2 else -1
        return b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    @F.arrow_udf("binary")
    def strip_spans_udf(data: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(data.to_pylist(), spans.to_pylist())
        return pa.array(
            [doc_spans and strip_spans(text, doc_spans) for text, doc_spans in rows],
            pa.binary(),
        )

    return strip_spans_udf(
        F.when(F.isnotnull("spans"), F.col("text").cast("binary")), "spans"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_span_starts = matches.withColumn(
        "opens",
        F.when(prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")),
    )
    spans = with_span_starts.select(
        F.col("key").alias("doc_id"), F.max("opens").over(window).alias("start"), "end"
    )
    return spans.groupBy("doc_id", "start").agg(F.max("end").alias("end"))


def _word_spans(strings: DataFrame, min_words: int, crowd_bytes: int) -> DataFrame:
    return _merge_spans(
        _find_long_matches(
            strings, min_words, crowd_bytes, width=CODE_BYTES, by_word=True
        )
    )


def _word_matches(strings: DataFrame, min_words: int, crowd_bytes: int) -> DataFrame:
    """Return ``(key, start, end)`` byte spans for repeats of at least ``min_words`` words."""
    spans = stored(
        _collect_spans(_word_spans(strings, min_words, crowd_bytes)).withColumnRenamed(
            "doc_id", "key"
        )
    )
    with_spans = prefilter(strings, spans, ["key"]).join(spans, "key")
    return with_spans.mapInArrow(
        _word_spans_to_byte_spans, "key long, start int, end int"
    )


def _word_spans_to_byte_spans(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_bytes(batches, MEGABYTE, "data"):
        data, byte_offsets = arrays.to_byte_buffers(batch["data"])
        first_positions, last_positions = find_word_boundaries(
            data.tobytes(), byte_offsets, WHITESPACE
        )
        word_offsets, row_indices = np.searchsorted(
            first_positions, byte_offsets
        ), arrays.parent_indices(arrays.list_offsets(batch["spans"]))
        start, end = (
            word_offsets[row_indices] + field.to_numpy()
            for field in batch["spans"].flatten().flatten()
        )
        start = np.where(
            start == word_offsets[row_indices],
            byte_offsets[row_indices],
            first_positions[start],
        )
        end = np.where(
            end == word_offsets[row_indices + 1],
            byte_offsets[row_indices + 1],
            last_positions[end - 1] + 1,
        )
        span_columns = [
            (position - byte_offsets[row_indices]).astype(np.int32)
            for position in (start, end)
        ]
        yield pa.record_batch(
            [batch["key"].take(row_indices), *span_columns], ["key", "start", "end"]
        )


def _find_long_matches(
    strings: DataFrame,
    size: int,
    crowd_bytes: int,
    choices: int | None = None,
    width: int = 1,
    by_word: bool = False,
) -> DataFrame:
    """Return ``(key, start, end)`` for the repeats in ``strings(key, data, copies)``.

    ``choices`` is the number of candidate anchors per window. The window ``size``, lengths and offsets are measured in
    symbols of ``width`` bytes. If ``by_word`` is set, the strings are first encoded with `encode_word_hashes`.
    """
    choices = choices or 3 * size // 4
    key_type = strings.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, copies long, start int, length int, anchor long, digest binary, periodic boolean"
    fingerprints = stored(
        strings.mapInArrow(
            partial(
                _fragment_batches,
                size=size,
                choices=choices,
                width=width,
                by_word=by_word,
            ),
            schema,
        )
    )
    is_repeated = (F.sum("copies") > 1) | F.bool_or("periodic")
    repeated_anchors = (
        fingerprints.groupBy("anchor")
        .agg(is_repeated.alias("recurs"))
        .filter("recurs")
        .select("anchor")
    )
    occurrences = stored(
        lookup_join(fingerprints, repeated_anchors, "anchor", spread=["key", "start"])
    )

    distinct_fragments = occurrences.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("first")
    )
    fragments = stored(
        _fetch_fragment_bytes(
            prefilter(strings, occurrences, ["key"]), distinct_fragments, width, by_word
        )
    )
    anchor_sizes = fragments.groupBy("anchor").agg(
        (width * F.sum("length")).alias("bytes")
    )
    skewed_anchors = stored(
        anchor_sizes.filter((F.col("bytes") > crowd_bytes) & F.lit(choices > 1)).select(
            "anchor"
        )
    )

    matches = _index_by_anchor(
        lookup_join(
            fragments, skewed_anchors, "anchor", "left_anti", spread=["digest"]
        ),
        size,
        width,
    )
    if not skewed_anchors.isEmpty():
        skewed_fragments = lookup_join(
            fragments, skewed_anchors, "anchor", spread=["digest"]
        ).withColumnRenamed("digest", "key")
        reduced_choices = max(1, choices // _RESPLIT_FACTOR)
        matches = matches.union(
            _find_long_matches(
                skewed_fragments.select("key", "data", "copies"),
                size,
                crowd_bytes,
                reduced_choices,
                width,
            )
        )
    matched_occurrences = lookup_join(
        occurrences, stored(matches), "digest", spread=["key", "start"]
    )
    return matched_occurrences.selectExpr(
        "key", "start + match_start AS start", "start + match_end AS end"
    )


def _prepare_search_batches(batches: Batches, by_word: bool) -> Batches:
    """Yield size-bounded batches. Words are encoded on the fly in each task, so no encoded corpus is materialized."""
    for batch in arrays.rebatch_by_bytes(batches, MEGABYTE, "data"):
        yield (
            batch.drop_columns("data").append_column(
                "data", encode_word_hashes(batch["data"])
            )
            if by_word
            else batch
        )


def _fetch_fragment_bytes(
    strings: DataFrame, fragments: DataFrame, width: int, by_word: bool
) -> DataFrame:
    """Fetch each fragment's bytes from its first occurrence."""

    def extract_fragments(batches: Batches) -> Batches:
        for batch in _prepare_search_batches(batches, by_word):
            fragment_batch, data = (
                pa.RecordBatch.from_struct_array(batch["wanted"].flatten()),
                batch["data"].to_pylist(),
            )
            row_indices = arrays.parent_indices(arrays.list_offsets(batch["wanted"]))
            byte_ranges = (
                np.column_stack(
                    [row_indices, fragment_batch["start"], fragment_batch["length"]]
                )
                * [1, width, width]
            ).tolist()
            fragment_data = [
                data[row][start : start + length] for row, start, length in byte_ranges
            ]
            yield fragment_batch.drop_columns("start").append_column(
                "data", pa.array(fragment_data, pa.binary())
            )

    fragment_list = F.collect_list(
        F.struct("first.start", "anchor", "digest", "length", "copies")
    ).alias("wanted")
    with_fragments = strings.select("key", "data").join(
        fragments.groupBy("first.key").agg(fragment_list), "key"
    )
    return with_fragments.mapInArrow(
        extract_fragments,
        "anchor long, digest binary, length int, copies long, data binary",
    )


def _index_by_anchor(fragments: DataFrame, size: int, width: int) -> DataFrame:
    shards = fragments.repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(
        partial(_find_fragment_matches, size=size, width=width),
        "digest binary, match_start int, match_end int",
    )


def _to_symbols(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated strings as unsigned ``width``-byte symbols, and each string's offset in symbols."""
    data, offsets = arrays.to_byte_buffers(strings)
    return data.view(f"<u{width}"), offsets // width


def _find_fragment_matches(batches: Batches, size: int, width: int) -> Batches:
    """Index the fragments in shards that never split an anchor group, and yield the spans of long matches."""
    for batch, group_offsets in arrays.rebatch_by_group(batches, "anchor"):
        group_sizes = np.add.reduceat(batch["length"].to_numpy(), group_offsets[:-1])
        for group_slice in arrays.slices_by_size(group_sizes, _SHARD_BYTES):
            shard = batch[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            index = build_index(
                *_to_symbols(shard["data"], width), shard["copies"].to_numpy()
            )
            is_long_match = matching_statistics(index) >= size
            run_starts, run_ends = (
                np.flatnonzero(np.diff(is_long_match, prepend=False)).reshape(-1, 2).T
            )
            fragment_indices = np.searchsorted(index.ends, run_starts)
            fragment_starts = (index.ends - shard["length"].to_numpy())[
                fragment_indices
            ]
            yield pa.record_batch(
                {
                    "digest": shard["digest"].take(fragment_indices),
                    "match_start": (run_starts - fragment_starts).astype(np.int32),
                    "match_end": (run_ends - 1 + size - fragment_starts).astype(
                        np.int32
                    ),
                }
            )


def _fragment_batches(
    batches: Batches, size: int, choices: int, width: int, by_word: bool
) -> Batches:
    for batch in _prepare_search_batches(batches, by_word):
        chunks = arrays.rebatch_by_bytes([batch], width * _FRAGMENT_BATCH_BYTES, "data")
        yield pa.concat_batches(
            [_split_into_fragments(chunk, size, choices, width) for chunk in chunks]
        )


def _split_into_fragments(
    strings: pa.RecordBatch, size: int, choices: int, width: int
) -> pa.RecordBatch:
    """Assign each window to exactly one fragment: up to ``choices`` adjacent windows of a string sharing an anchor."""
    data, offsets = _to_symbols(strings["data"], width)
    anchors = _compute_anchors(data, size, choices)
    window_ends = np.maximum(offsets[:-1], offsets[1:] - size + 1)
    boundaries, _ = arrays.value_counts(
        np.concatenate([arrays.run_offsets(anchors), offsets, window_ends])
    )
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    fragment_counts = np.where(
        boundaries[:-1] < window_ends[row_indices],
        -(-np.diff(boundaries) // choices),
        0,
    )
    row_indices = np.repeat(row_indices, fragment_counts)
    starts = np.repeat(
        boundaries[:-1], fragment_counts
    ) + choices * arrays.concat_ranges(0, fragment_counts)
    lengths = (
        np.minimum(choices, np.repeat(boundaries[1:], fragment_counts) - starts)
        + size
        - 1
    )

    content = data.tobytes()
    window_bytes = width * size
    fragments = [
        content[start:end]
        for start, end in (width * np.column_stack([starts, starts + lengths])).tolist()
    ]
    # Two windows in a fragment can be equal only if the bytes common to all its windows occur again within it.
    is_periodic = [
        fragment.find(fragment[-window_bytes:window_bytes], 1 - window_bytes) >= 0
        for fragment in fragments
    ]
    return pa.record_batch(
        {
            "key": strings["key"].take(row_indices),
            "copies": strings["copies"].take(row_indices),
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(fragment) for fragment in fragments],
                pa.binary(),
            ),
            "periodic": pa.array(is_periodic, pa.bool_()),
        }
    )


def _compute_anchors(data: np.ndarray, size: int, choices: int) -> np.ndarray:
    """Compute the anchor of the window at each position. Each pass doubles the span of the hashes or sliding minima."""
    initial_values, initial_span = (
        (arrays.sliding_uint64(data)[:-8], 8) if data.itemsize == 1 else (data, 1)
    )
    hashes = initial_values.astype(np.uint64)
    for step in _doubling_steps(initial_span, size - choices + 1):
        hashes = arrays.mix64(hashes[:-step]) + hashes[step:]
    min_hashes = arrays.mix64(hashes)
    for step in _doubling_steps(1, choices):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    return min_hashes


def _doubling_steps(span: int, target_span: int) -> list[int]:
    """Return the increments that grow ``span`` to ``target_span``, at most doubling it at each step."""
    steps = []
    while span < target_span:
        steps.append(min(span, target_span - span))
        span += steps[-1]
    return steps
