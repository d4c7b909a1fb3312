import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldframe.llm import arrays, repeats
from coldframe.llm.corpus import stored
from coldframe.llm.run_length_index import build_index, matching_statistics
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    apply_random_edits,
    generate_text,
    unruly,
)

SMALL_ALPHABET_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)


def windows(data, size, min_words):
    """Yield (content, start, end) for each sliding window of ``size`` bytes and, if set, ``min_words`` words."""
    for pos in range(len(data) - size + 1):
        yield data[pos : pos + size], pos, pos + size
    if min_words:
        words = data.split()
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        for pos, stop in enumerate(range(min_words, len(words) + 1)):
            start = word_spans[pos][0] if pos else 0
            end = word_spans[stop - 1][1] if stop < len(words) else len(data)
            yield tuple(words[pos:stop]), start, end


def brute_force_repeats(texts, size, min_words=None):
    """Yield each text's repeated byte spans and the bytes remaining after their removal."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content for data in encoded for content, _, _ in windows(data, size, min_words)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for content, start, end in windows(data, size, min_words):
            if window_counts[content] > 1:
                mask[start:end] = b"x" * (end - start)
        spans = [run.span() for run in re.finditer(b"x+", mask)]
        yield spans, bytes(b for b, is_repeated in zip(data, mask) if not is_repeated)


def brute_force_passages(texts, min_words):
    """Yield each text's repeated spans as word offsets."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    counts = Counter(
        words[pos : pos + min_words]
        for words in tokenized
        for pos in range(len(words) - min_words + 1)
    )
    for words in tokenized:
        mask = bytearray(len(words))
        for pos in range(len(words) - min_words + 1):
            if counts[words[pos : pos + min_words]] > 1:
                mask[pos : pos + min_words] = b"x" * min_words
        yield [run.span() for run in re.finditer(b"x+", mask)]


@given(
    st.lists(
        st.tuples(SMALL_ALPHABET_STRATEGY, st.integers(1, 3)), min_size=1, max_size=5
    )
)
@settings(deadline=None)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    index = build_index(
        *arrays.to_byte_buffers(pa.array([data for data, _ in strings])),
        np.array([n for _, n in strings]),
    )
    suffixes = [
        data[pos:]
        for data, copies in strings
        for pos in range(len(data) + 1)
        for _ in range(copies)
    ]
    expected = [
        sorted(
            [
                0,
                *(
                    len(os.path.commonprefix([data[pos:], suffix]))
                    for suffix in suffixes
                ),
            ]
        )[-2]
        for data, _ in strings
        for pos in range(len(data) + 1)
    ]
    assert matching_statistics(index).tolist() == expected


@given(
    st.lists(
        st.tuples(SMALL_ALPHABET_STRATEGY, st.integers(1, 3)), min_size=1, max_size=5
    )
)
@settings(deadline=None)
def test_matching_statistics_agree_for_uint32_and_byte_symbols(strings):
    data, offsets = arrays.to_byte_buffers(pa.array([data for data, _ in strings]))
    copies = np.array([n for _, n in strings])
    byte_index, uint32_index = (
        build_index(symbols, offsets, copies)
        for symbols in (data, data.astype(np.uint32) << 24)
    )
    assert (
        matching_statistics(uint32_index).tolist()
        == matching_statistics(byte_index).tolist()
    )


def test_duplicates_add_no_runs_to_index():
    data, offsets = arrays.to_byte_buffers(
        pa.array([generate_text(random.Random(1), 100)])
    )
    single_index, duplicated_index = (
        build_index(data, offsets, np.array([copies])) for copies in (1, 10**9)
    )
    assert len(single_index.run_rows) == len(duplicated_index.run_rows) < len(data)


@pytest.mark.parametrize("size", [32, 400])
def test_strip_repeated_bytes_matches_brute_force(spark, size):
    rng = random.Random(size)
    base = generate_text(rng, 600)
    repeated = generate_text(rng, 90)
    at_min = rng.randbytes(size // 2).hex()
    below_min = rng.randbytes(size // 2).hex()[1:]
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        apply_random_edits(rng, base, 4),
        generate_text(rng, 30_000),
        f"{repeated} and {repeated}",
        "ab" * (size // 2 + 1),
    ]
    texts += [
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        "y" * size,
        "x" * (size + 1),
    ]
    # Matches must not cross document boundaries, even when adjacent documents hold the two halves of a text.
    texts += [
        (full_text := rng.randbytes(size // 2).hex())[: size // 2],
        full_text[size // 2 :],
        full_text,
    ]
    rows = by_id(repeats.strip_repeated_bytes(unruly(documents(spark, texts)), size))
    assert [(list(map(tuple, row.spans)), row.kept) for row in rows] == list(
        brute_force_repeats(texts, size)
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_splitting_skewed_anchors_preserves_byte_repeats(spark, no_broadcasts):
    rng = random.Random(2)
    passage = rng.randbytes(14).hex()
    texts = [
        "".join(rng.choices("ab", k=30)) + passage + "".join(rng.choices("abc", k=30))
        for _ in range(60)
    ]
    spans_df = repeats.find_repeated_spans(
        documents(spark, texts), min_bytes=32, crowd_bytes=60
    )
    expected = [
        (doc_id, *span)
        for doc_id, (spans, _) in enumerate(brute_force_repeats(texts, 32))
        for span in spans
    ]
    assert sorted(map(tuple, spans_df.collect())) == expected


def test_word_repeats_match_brute_force(spark):
    rng = random.Random(5)
    at_min = generate_text(rng, 51)
    below_min = generate_text(rng, 50)
    repeated = generate_text(rng, 52)
    base = generate_text(rng, 900)
    long_word = rng.randbytes(200).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        apply_random_edits(rng, base, 14),
        generate_text(rng, 30_000),
        f"{repeated} and {repeated}",
        "a " * 51,
        "b " * 52,
    ]
    texts += [
        f"é {at_min} {long_word} 1",
        f"{long_word}!",
        f" {at_min}\n",
        at_min.replace(" ", "\r\n") + " 2",
    ]
    texts += [
        at_min.upper(),
        f"{at_min}s",
        *(f"<{i} {below_min} {i}>" for i in range(300)),
    ]
    rows = by_id(
        repeats.strip_repeated_bytes(unruly(documents(spark, texts)), min_words=51)
    )
    assert [(list(map(tuple, row.spans)), row.kept) for row in rows] == list(
        brute_force_repeats(texts, 400, 51)
    )


def test_splitting_skewed_anchors_preserves_word_repeats(spark):
    rng = random.Random(6)
    texts = [
        " ".join([*rng.choices("abc", k=9), *"uvwxyz", *rng.choices("abcd", k=9)])
        for _ in range(60)
    ]
    spans_df = repeats.find_repeated_spans(
        documents(spark, texts), min_words=8, crowd_bytes=200
    )
    expected = [
        (doc_id, *span)
        for doc_id, (spans, _) in enumerate(brute_force_repeats(texts, 400, 8))
        for span in spans
    ]
    assert sorted(map(tuple, spans_df.collect())) == expected


def test_removes_whitespace_between_adjacent_word_repeats(spark):
    first, second = (generate_text(random.Random(seed), 8) for seed in (7, 8))
    texts = [
        f"a {first} b",
        f"c {second} d",
        f"e {first} \n{second} f",
        f" {second}\n{first}\n",
        " ",
    ]
    deduplicated_df = repeats.remove_repeats(documents(spark, texts), min_words=8)
    assert dict(deduplicated_df.collect()) == {0: "a  b", 1: "c  d", 2: "e  f", 4: " "}


def test_remove_repeats_preserves_multibyte_characters_and_columns(spark):
    passage = generate_text(random.Random(3), 100)
    # In UTF-8, é and ĩ share their last byte, and é and è share their first byte.
    input_df = unruly(
        documents(spark, [None, "", f"aé{passage}éb", f"cĩ{passage}èd", passage])
    )
    deduplicated_df = repeats.remove_repeats(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [row.text for row in by_id(deduplicated_df)] == [None, "", "aééb", "cĩèd"]


def test_large_near_duplicates_retain_only_differing_characters(spark):
    chunk_expr = (
        "concat_ws('', transform(sequence(1, 4), k -> sha2(string(4 * n + k), 512)))"
    )
    chunks_expr = f"transform(sequence(1, 6000), n -> {chunk_expr})"
    input_df = spark.range(2).selectExpr(
        "id AS doc_id", f"array_join({chunks_expr}, if(id = 0, '<', '>')) AS text"
    )
    assert [row.text for row in by_id(repeats.remove_repeats(stored(input_df)))] == [
        "<" * 5999,
        ">" * 5999,
    ]


@pytest.mark.parametrize("length", ["min_bytes", "min_words"])
def test_rejects_too_small_minimum_length(spark, length):
    with pytest.raises(ValueError, match=length):
        repeats.find_repeated_spans(documents(spark, ["a"]), **{length: 5})
