"""Byte-level BPE tokenization using a lookup table of distinct words.

Merges never cross word boundaries, and a corpus has far fewer distinct words than word occurrences. Each distinct word
is therefore encoded once, and its token ids are joined back to its occurrences. A single shuffle join would be heavily
skewed, so frequent words are broadcast, up to a size limit, and only the remaining words go through the shuffle join.
"""

from __future__ import annotations

import json
import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coldframe.llm import arrays
from coldframe.llm.arrays import MEGABYTE, Batches
from coldframe.llm.bpe_words import WordSplitter
from coldframe.llm.corpus import stored, select_texts
from coldframe.llm.words import count_words, hash_words

MAX_FREQUENT_WORD_BYTES = 12 * MEGABYTE

_RARE_CODE = 0
# Below this count, broadcasting a word costs more than shuffling its few occurrences.
_MIN_WORD_COUNT = 3


def load_tokenizer(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> Tokenizer:
    """Load a tokenizer file from a local directory, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )


def build_word_table(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(word, count, ids)`` for each distinct word in the documents."""
    word_counts = count_words(select_texts(documents), _build_splitter(tokenizer))
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    return word_counts.mapInArrow(
        partial(_encode_words, definition=definition),
        "word string, count long, ids array<int>",
    )


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_broadcast_bytes: int = MAX_FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Tokenize each document and return ``(doc_id, ids)``, without adding tokens, truncating or padding.

    Special token strings in the text are encoded as those tokens. Null or empty text yields no ids.
    ``max_broadcast_bytes`` limits the total size of the broadcast words and does not affect the result.
    """
    corpus = select_texts(documents)
    sc = documents.sparkSession.sparkContext
    word_table = stored(build_word_table(corpus, tokenizer))
    frequent_words = _collect_frequent_words(word_table, max_broadcast_bytes)
    word_lookup = sc.broadcast(
        _build_word_lookup(frequent_words["word"].combine_chunks())
    )
    lookup_kwargs = {"split": _build_splitter(tokenizer), "frequent": word_lookup}

    word_sequences = corpus.mapInArrow(
        partial(_encode_word_sequences, **lookup_kwargs), "doc_id long, layout binary"
    )
    rare_positions = corpus.mapInArrow(
        partial(_find_rare_word_positions, **lookup_kwargs),
        "doc_id long, position int, word string",
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
    rare_ids_by_doc = (
        rare_positions.join(word_table, "word")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(ordered_ids.alias("rare_ids"))
    )
    frequent_ids = sc.broadcast(
        _build_token_id_table(frequent_words["ids"].combine_chunks())
    )

    # A scalar UDF can share its Python worker with the next UDF applied to the ids.
    @F.arrow_udf("array<int>")
    def assemble_ids(packed_codes: pa.Array, rare_ids: pa.Array) -> pa.Array:
        batch = pa.record_batch({"layout": packed_codes, "rare_ids": rare_ids})
        chunks = arrays.rebatch_by_bytes([batch], MEGABYTE // 4, "layout")
        return pa.concat_arrays(
            [
                _assemble_token_ids(*chunk.columns, *frequent_ids.value)
                for chunk in chunks
            ]
        )

    return word_sequences.join(rare_ids_by_doc, "doc_id", "left").select(
        "doc_id", assemble_ids("layout", "rare_ids").alias("ids")
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``text`` column, replacing any existing one.

    The decode table is only as large as the vocabulary, so it is broadcast for a map-side lookup. Null and
    out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_table = encoded.sparkSession.sparkContext.broadcast(
        _build_decode_table(tokenizer)
    )

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = arrays.slices_by_size(np.diff(arrays.list_offsets(ids)), MEGABYTE // 4)
        return pa.chunked_array(
            [_decode_token_ids(ids[chunk], decode_table.value) for chunk in chunks],
            pa.string(),
        ).combine_chunks()

    return encoded.withColumn("text", decode_ids("ids"))


def _build_splitter(tokenizer: Tokenizer) -> WordSplitter:
    definition = json.loads(tokenizer.to_str())
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_byte_level_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and model["type"] == "BPE"
    )
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    ]
    unsupported_options += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if not is_byte_level_bpe or any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or stripping"
        )
    return WordSplitter([token["content"] for token in added_tokens])


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping: visible characters map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and chr(byte) != " " else next(substitutes)
        for byte in range(256)
    ]


def _build_decode_table(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return each token's bytes, indexed by token id, with a trailing empty entry for unknown ids."""
    char_to_byte = {character: byte for byte, character in enumerate(_byte_alphabet())}
    vocabulary = tokenizer.get_vocab()
    token_bytes = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        byte_values = [char_to_byte.get(character) for character in token]
        token_bytes[token_id] = (
            token.encode() if None in byte_values else bytes(byte_values)
        )
    return pa.array(token_bytes, pa.binary())


def _collect_frequent_words(word_table: DataFrame, max_bytes: int) -> pa.Table:
    """Collect up to ``max_bytes`` of the words with the highest count per byte, sorted by descending count."""
    word_bytes = F.octet_length("word")
    # Eight buckets per power of two gives at most a few hundred buckets, regardless of corpus size.
    bucket = F.floor(8 * F.log2(F.col("count") / word_bytes))
    bucketed = word_table.filter(F.col("count") >= _MIN_WORD_COUNT).withColumn(
        "level", bucket
    )
    histogram = (
        bucketed.groupBy("level")
        .agg(F.sum(word_bytes))
        .orderBy(F.desc("level"))
        .collect()
    )
    num_buckets = int(
        np.searchsorted(
            np.cumsum([total for _, total in histogram]), max_bytes, "right"
        )
    )
    selected = bucketed.filter(
        F.col("level") >= histogram[num_buckets - 1].level
        if num_buckets
        else F.lit(False)
    )
    return (
        selected.select("word", "count", "ids")
        .toArrow()
        .sort_by([("count", "descending")])
    )


def _encode_words(batches: Batches, definition: Broadcast) -> Batches:
    tokenizer = Tokenizer.from_str(definition.value)
    alphabet = _byte_alphabet()
    special_ids = {
        token.content: [token_id]
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        return special_ids.get(word) or [
            token.id
            for token in tokenize(word.encode().decode("latin-1").translate(alphabet))
        ]

    for batch in batches:
        yield batch.append_column(
            "ids",
            pa.array(map(encode_word, batch["word"].to_pylist()), pa.list_(pa.int32())),
        )


def _hash_words_uint32(words: pa.Array) -> np.ndarray:
    chunks = arrays.rebatch_by_bytes([pa.record_batch({"text": words})], MEGABYTE)
    return np.concatenate(
        [
            np.zeros(0, np.uint32),
            *(hash_words(chunk["text"]).astype(np.uint32) for chunk in chunks),
        ]
    )


def _build_word_lookup(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words indexed by code, their sorted hashes, and each hash's code with a trailing `_RARE_CODE`.

    Tasks search these read-only arrays directly, which avoids building a hash table per task.
    """
    hashes = _hash_words_uint32(words)
    order = np.argsort(hashes, kind="stable")
    return (
        pa.concat_arrays([pa.array([""]), words]),
        hashes[order],
        np.append(order + 1, _RARE_CODE).astype(np.int32),
    )


def _build_token_id_table(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and each word code's offset into them. `_RARE_CODE` maps to an empty range."""
    flat_ids = np.append(ids.flatten().to_numpy(), 0)
    return flat_ids.astype(np.min_scalar_type(flat_ids.max())), np.append(
        0, arrays.list_offsets(ids)
    ).astype(np.int32)


def _dictionary_encode_words(
    texts: pa.Array, split: WordSplitter, frequent: Broadcast
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words, per-text offsets, and each word's code: its rank among the frequent words, or `_RARE_CODE`."""
    words_by_code, hashes, lookup_codes = frequent.value
    words, offsets = split(texts)
    encoded = words.dictionary_encode()
    candidate_codes = lookup_codes[
        arrays.find(hashes, _hash_words_uint32(encoded.dictionary))
    ]
    codes = np.where(
        pc.equal(words_by_code.take(candidate_codes), encoded.dictionary),
        candidate_codes,
        _RARE_CODE,
    )
    return words, offsets, codes[encoded.indices.to_numpy()]


def _encode_word_sequences(
    batches: Batches, split: WordSplitter, frequent: Broadcast
) -> Batches:
    """Encode each text as a sequence of varint word codes, about a third of its original size."""
    for batch in arrays.rebatch_by_bytes(batches, MEGABYTE):
        _, offsets, codes = _dictionary_encode_words(batch["text"], split, frequent)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "layout": arrays.encode_varints(codes, offsets)}
        )


def _find_rare_word_positions(
    batches: Batches, split: WordSplitter, frequent: Broadcast
) -> Batches:
    for batch in arrays.rebatch_by_bytes(batches, MEGABYTE):
        words, offsets, codes = _dictionary_encode_words(batch["text"], split, frequent)
        rare_indices = np.flatnonzero(codes == _RARE_CODE)
        doc_indices = np.searchsorted(offsets, rare_indices, "right") - 1
        positions = (rare_indices - offsets[doc_indices]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "position": positions,
                "word": words.take(rare_indices),
            }
        )


def _assemble_token_ids(
    packed_codes: pa.Array,
    rare_ids: pa.Array,
    frequent_ids: np.ndarray,
    frequent_offsets: np.ndarray,
) -> pa.Array:
    """Expand each word code into that word's token ids. ``rare_ids`` must be ordered by word position."""
    codes, word_offsets = arrays.decode_varints(packed_codes)
    rare_indices = np.flatnonzero(codes == _RARE_CODE)
    ids_per_rare_word = rare_ids.flatten()
    source_offsets = frequent_offsets[codes]
    lengths = frequent_offsets[codes + 1] - source_offsets
    lengths[rare_indices] = np.diff(arrays.list_offsets(ids_per_rare_word))
    target_offsets = arrays.lengths_to_offsets(lengths)
    ids = frequent_ids.take(
        arrays.concat_ranges(source_offsets, lengths), mode="clip"
    ).astype(np.int32)
    ids[arrays.concat_ranges(target_offsets[rare_indices], lengths[rare_indices])] = (
        ids_per_rare_word.flatten().to_numpy()
    )
    return arrays.to_list_array(ids, target_offsets[word_offsets])


def _decode_token_ids(ids: pa.Array, decode_table: pa.Array) -> pa.Array:
    unknown_id = len(decode_table) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    data, offsets = arrays.to_byte_buffers(
        decode_table.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
    )
    text_bytes = arrays.to_string_array(
        data, offsets[arrays.list_offsets(ids)], pa.binary()
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )
