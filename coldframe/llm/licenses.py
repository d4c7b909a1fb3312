"""License notice detection: an exact set-similarity join of text blocks and templates, using Spark built-in functions.

A *block* is a sliding window of words twice as long as the longest template. Blocks overlap by half, so every notice
fits entirely in one. A block matches a template if it contains at least ``percent`` % of the template's distinct words,
in any order.

Template words are sorted globally by ascending document frequency. This enables the prefix, length and positional
filters of Xiao et al., "Efficient similarity joins for near duplicate detection" (2008), none of which drops a match.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.llm.corpus import stored, select_texts
from coldframe.llm.words import ALPHANUMERIC_WORD
from coldframe.operators.joins import prefilter

CONTAINMENT_THRESHOLD_PERCENT = 90
MAX_TEMPLATE_WORDS = 100_000


class Template(NamedTuple):
    label: str
    text: str
    base: bool = (
        False  # whether a scan also reports the positions of its exact phrase matches
    )


# Names of common licenses, and the opening words of their standard notices.
TEMPLATES = (
    Template("mit", "under the MIT License", base=True),
    Template("apache-2", "Apache License, Version 2", base=True),
    Template("cc-by-nc", "CC BY-NC", base=True),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    Template("gpl", "GNU General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "All rights reserved"),
)


def find_notices(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    percent: int = CONTAINMENT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return one row for each matching pair of block and template.

    The columns are ``doc_id``, ``block_start``, ``template`` (its index), ``label``, ``base``, ``containment`` (0 to
    1) and ``places``, the positions of exact phrase matches that start in the block's first half. Words are runs of
    letters and digits, indexed from 0; matching is case-insensitive. A null or empty text produces no rows.
    """
    corpus = select_texts(documents)
    return _match_templates(
        corpus, stored(_document_word_stats(corpus, templates)), templates, percent
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    percent: int = CONTAINMENT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Aggregate the results of `find_notices` for every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the exact phrase matches of base templates.
    ``labels`` lists all matching templates, and ``score`` is their highest containment. Labels are deduplicated,
    sorted and comma-separated. Without a match, ``n_base`` and ``score`` are 0, ``first_word`` and ``last_word`` are
    null, and the labels are empty.
    """
    corpus = select_texts(documents)
    word_stats = stored(_document_word_stats(corpus, templates))
    base_positions = F.when(F.col("base") & (F.size("places") > 0), F.col("places"))

    def concat_labels(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    match_summary = (
        _match_templates(corpus, word_stats, templates, percent)
        .groupBy("doc_id")
        .agg(
            F.sum(F.array_size(base_positions)).alias("n_base"),
            F.min(F.array_min(base_positions)).alias("first_word"),
            F.max(F.array_max(base_positions)).alias("last_word"),
            concat_labels(F.when(base_positions.isNotNull(), F.col("label"))).alias(
                "base_labels"
            ),
            concat_labels(F.col("label")).alias("labels"),
            F.max("containment").alias("score"),
        )
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return (
        word_stats.select("doc_id", "n_words")
        .join(match_summary, "doc_id", "left")
        .fillna(defaults)
    )


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD, template.text.lower())


def _build_vocabulary(templates: Sequence[Template]) -> list[str]:
    phrases = [_tokenize_template(template) for template in templates]
    if not phrases or not all(phrases) or sum(map(len, phrases)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"there must be templates, each with words, and {MAX_TEMPLATE_WORDS} words at most in all"
        )
    return sorted(set().union(*phrases))


def _word_array_literal(words: Sequence[str]) -> Column:
    """Build an array column of words from a single string literal rather than one literal per word."""
    return F.split(F.lit(" ".join(words)), " ")


def _with_words(corpus: DataFrame) -> DataFrame:
    return corpus.select(
        "doc_id",
        F.regexp_extract_all(F.lower("text"), F.lit(ALPHANUMERIC_WORD), 0).alias(
            "words"
        ),
    )


def _document_word_stats(corpus: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return each document's word count and the template words it contains."""
    matched_tokens = F.array_intersect(
        "words", _word_array_literal(_build_vocabulary(templates))
    )
    return _with_words(corpus).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        matched_tokens.alias("tokens"),
    )


def _match_templates(
    corpus: DataFrame,
    word_stats: DataFrame,
    templates: Sequence[Template],
    percent: int,
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    doc_frequency = dict(
        word_stats.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(
        _build_vocabulary(templates), key=lambda token: doc_frequency.get(token, 0)
    )
    index, prefix_tokens = _build_prefix_index(corpus, templates, token_order, percent)
    stride = max(len(_tokenize_template(template)) for template in templates)

    # Prefix filter: a text or block with none of a template's rarest words cannot reach the threshold.
    candidate_docs = prefilter(
        corpus,
        word_stats.filter(
            F.arrays_overlap("tokens", _word_array_literal(prefix_tokens))
        ),
        ["doc_id"],
    )
    blocks = _split_into_blocks(candidate_docs, stride).filter(
        F.exists("block", lambda word: word.isin(prefix_tokens))
    )
    probes = blocks.withColumn(
        "tokens", F.array_intersect(_word_array_literal(token_order), "block")
    )
    pairs = probes.select(
        "*", F.posexplode_outer("tokens").alias("rank", "token")
    ).join(F.broadcast(index), "token")
    length_filter = F.size("tokens") >= F.col("needed")
    # Positional filter: both sides must have enough words remaining, starting from their first common word.
    positional_filter = F.least(
        F.size("tokens") - F.col("rank"), F.size("wanted") - F.col("wanted_rank")
    ) >= F.col("needed")

    # Verify each pair only at its first common word to avoid duplicate rows.
    common_tokens = F.array_intersect("wanted", "tokens")
    is_verified = (F.get(common_tokens, 0) == F.col("token")) & (
        F.size(common_tokens) >= F.col("needed")
    )
    starts = F.sequence(F.lit(0), F.lit(stride - 1))
    exact_match_starts = F.filter(
        starts,
        lambda start: F.slice("block", start + 1, F.size("phrase")) == F.col("phrase"),
    )
    return pairs.filter(length_filter & positional_filter & is_verified).select(
        "doc_id",
        "block_start",
        "template",
        "label",
        "base",
        (F.size(common_tokens) / F.size("wanted")).alias("containment"),
        F.transform(
            exact_match_starts, lambda start: F.col("block_start") + start
        ).alias("places"),
    )


def _split_into_blocks(corpus: DataFrame, stride: int) -> DataFrame:
    starts = F.sequence(F.lit(1), F.size("words") + 1, F.lit(stride))
    blocks = F.transform(starts, lambda start: F.slice("words", start, 2 * stride))
    exploded = _with_words(corpus).select(
        "doc_id", F.posexplode(blocks).alias("number", "block")
    )
    return exploded.select(
        "doc_id", (F.col("number").cast("long") * stride).alias("block_start"), "block"
    )


def _build_prefix_index(
    corpus: DataFrame,
    templates: Sequence[Template],
    token_order: list[str],
    percent: int,
) -> tuple[DataFrame, list[str]]:
    """Return an index with one row per template and prefix token, and the sorted distinct prefix tokens."""
    token_ranks = {token: rank for rank, token in enumerate(token_order)}
    entries, prefix_tokens = [], set()
    for template_id, template in enumerate(templates):
        phrase = _tokenize_template(template)
        template_tokens = sorted(set(phrase), key=token_ranks.get)
        min_overlap = -(-percent * len(template_tokens) // 100)
        prefix = template_tokens[: len(template_tokens) - min_overlap + 1]
        prefix_tokens.update(prefix)
        metadata = map(F.lit, (template_id, template.label, template.base, min_overlap))
        entries.append(
            F.struct(
                *metadata, *map(_word_array_literal, (phrase, template_tokens, prefix))
            )
        )
    table = corpus.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(entries))
    )
    table = table.toDF(
        "template", "label", "base", "needed", "phrase", "wanted", "prefix"
    )
    return table.select("*", F.posexplode("prefix").alias("wanted_rank", "token")).drop(
        "prefix"
    ), sorted(prefix_tokens)
