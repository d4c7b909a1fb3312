import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from coldframe.llm import arrays, bpe
from coldframe.llm.bpe_words import WordSplitter
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, documents, generate_text, unruly

EDGE_CASE_TEXT_STRATEGY = st.text(
    "''  \n\t\x0b\x1c\x85 　​strevmldSé7²!\U0001f600\U000105c0"
)
SPLITTER = WordSplitter()


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text()))
@settings(deadline=None, max_examples=600)
def test_word_splitter_matches_byte_level_pre_tokenizer(texts):
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    expected = [
        [text[start:end] for _, (start, end) in pre_tokenize(text)] for text in texts
    ]
    assert (
        arrays.to_list_array(*SPLITTER(pa.array(texts, pa.string()))).to_pylist()
        == expected
    )


@pytest.mark.parametrize("frequent_bytes", [0, 2000, bpe.MAX_FREQUENT_WORD_BYTES])
def test_encodes_and_round_trips_at_any_broadcast_size(
    spark, tokenizer, frequent_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 30_000),
        "I'll  say it's\n\n 'tis 1,234  ",
        "<|endoftext|>",
    ]
    texts += [
        "a  <|endoftext|>'s<|endoftext|><|endoftext|> b !<|endoftext|>!",
        "<|endof",
        "text|>",
    ]
    encoded_df = bpe.encode(unruly(documents(spark, texts)), tokenizer, frequent_bytes)
    decoded_df = bpe.decode(encoded_df, tokenizer)
    assert (
        decoded_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    rows = by_id(decoded_df)
    assert [row.ids for row in rows] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.text for row in rows] == [text or "" for text in texts]


def test_decode_matches_tokenizer_library_for_arbitrary_ids(spark, tokenizer):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(limit) for _ in range(40)]
        for limit in [256, 50_257, 60_000] * 10
    ]
    df = spark.createDataFrame(
        enumerate([*id_lists, None, [], [None, -1, 64]]), "n long, ids array<int>"
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.text for row in by_id(bpe.decode(df, tokenizer))] == [
        *expected,
        "",
        "",
        "a",
    ]


def test_word_table_has_one_row_per_word(spark, tokenizer):
    words_df = bpe.build_word_table(
        documents(spark, ["to be or to be", "to"]), tokenizer
    )
    assert sorted(words_df.select("word", "count").collect()) == [
        (" be", 2),
        (" or", 1),
        (" to", 1),
        ("to", 2),
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, ["a"]), bpe.load_tokenizer("word_bpe_49k.json"))
