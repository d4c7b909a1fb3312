import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coldframe.llm import arrays
from coldframe.llm.corpus import select_texts
from coldframe.llm.words import NOT_ALPHANUMERIC, hash_words, split_words
from tests.llm.samples import words_of


@given(st.lists(st.lists(st.integers(0, 2**32 - 1))))
@settings(deadline=None)
def test_varint_encoding_round_trips(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    offsets = arrays.lengths_to_offsets(np.array([len(row) for row in rows], np.int64))
    decoded, decoded_offsets = arrays.decode_varints(
        arrays.encode_varints(values, offsets)
    )
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@given(st.lists(st.text("aB z.\té\x00İ") | st.text()))
@settings(deadline=None)
def test_words_are_split_and_hashed_by_content(batch):
    words, offsets = split_words(pa.array(["left out", *batch])[1:], NOT_ALPHANUMERIC)
    assert arrays.to_list_array(words, offsets).to_pylist() == [
        words_of(text) for text in batch
    ]
    words, hashes = words.to_pylist(), hash_words(words).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_rebatching_does_not_split_groups():
    keys = [[1, 1], [], [1, 2, 3], [3], [3, 4]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    actual = [
        (batch["key"].to_pylist(), offsets.tolist())
        for batch, offsets in arrays.rebatch_by_group(batches, "key")
    ]
    assert actual == [([1, 1, 1, 2], [0, 3, 4]), ([3, 3, 3], [0, 3]), ([4], [0, 1])]


def test_select_texts_deduplicates_by_id_keeping_max_text(spark):
    df = spark.sql(
        "VALUES (1, 'a'), (1, 'b'), (1, NULL), (2, NULL), (NULL, 'c'), (3, string(X'61FF')) AS t(doc_id, text)"
    )
    assert sorted(map(tuple, select_texts(df).collect())) == [
        (1, "b"),
        (2, ""),
        (3, "a�"),
    ]
