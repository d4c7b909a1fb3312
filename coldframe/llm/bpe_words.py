"""Vectorized pre-tokenization (word splitting) for byte-level BPE.

A word is a special token, an English contraction such as ``'ll``, or a run of letters, of digits or of other symbols
with at most one leading space. Any remaining whitespace forms separate words.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from coldframe.llm import arrays

_UNSEEN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    """Callable that splits an array of texts into a flat array of words and per-text offsets into it."""

    def __init__(self, special_tokens: Sequence[str] = ()):
        self._special_tokens = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._ascii_kinds = bytes(
            _classify_character(chr(code_point)) for code_point in range(128)
        ).ljust(256, b"\0")
        self._kinds = None

    def __call__(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        data, text_offsets = arrays.to_byte_buffers(texts)
        content = data.tobytes()
        special_spans = self._special_spans(content, text_offsets)
        # Splitting rules never cross a text or special token boundary.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[special_spans.ravel()] = True

        char_classes = self._kind_of_each_byte(data, content)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_last_whitespace(is_word_start, data, char_classes == _BLANK, is_boundary)
        _mark_contractions(is_word_start, data, is_boundary)
        is_word_start[
            arrays.concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        word_offsets = np.flatnonzero(is_word_start)
        return arrays.to_string_array(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _special_spans(self, content: bytes, text_offsets: np.ndarray) -> np.ndarray:
        spans = []
        if any(token in content for token in self._special_tokens):
            pattern = re.compile(b"|".join(map(re.escape, self._special_tokens)))
            spans = [
                match.span()
                for bounds in zip(text_offsets, text_offsets[1:])
                for match in pattern.finditer(content, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kind_of_each_byte(self, data: np.ndarray, content: bytes) -> np.ndarray:
        if self._kinds is None:
            self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        char_classes = np.frombuffer(
            bytearray(content.translate(self._ascii_kinds)), np.uint8
        )
        non_ascii = np.flatnonzero(data > 127)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        for code_point in set(
            code_points[self._kinds[code_points] == _UNSEEN].tolist()
        ):
            self._kinds[code_point] = _classify_character(chr(code_point))
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        return char_classes


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(split(example + character)) == 1
        ),
        _BLANK,
    )


def _split_last_whitespace(
    is_word_start: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word: a space prefixes the word, any other is its own word."""
    word_starts = (
        np.flatnonzero((is_whitespace[:-1] > is_whitespace[1:]) > is_boundary[1:-1]) + 1
    )
    last_whitespace = word_starts - 1
    while (is_continuation_byte := data[last_whitespace] >> 6 == 2).any():
        last_whitespace -= is_continuation_byte
    is_word_start[last_whitespace] = True
    is_word_start[word_starts] = data[last_whitespace] != ord(" ")


def _mark_contractions(
    is_word_start: np.ndarray, data: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            starts = starts[~is_boundary[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        is_word_start[starts + 1] = False
        is_word_start[starts + 1 + len(suffix)] = True
