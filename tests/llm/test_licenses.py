import random
import re

import pytest

from coldframe.llm import licenses
from coldframe.llm.licenses import Template
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    unruly,
    words_of,
)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_filters_retain_all_matching_blocks(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(30)]
    weights = [1 / n for n in range(2, 32)]
    templates = [
        Template(f"t{n}", " ".join(rng.choices(vocabulary[:20], k=n)))
        for n in range(1, 11)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(90)))
        for _ in range(40)
    ]

    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(0, len(words), 10):
            for template_id, phrase in enumerate(
                words_of(template.text) for template in templates
            ):
                overlap = len(set(phrase) & set(words[start : start + 20]))
                positions = [
                    i
                    for i in range(start, start + 10)
                    if words[i : i + len(phrase)] == phrase
                ]
                if 100 * overlap >= percent * len(set(phrase)):
                    expected.append(
                        (
                            doc_id,
                            start,
                            template_id,
                            overlap / len(set(phrase)),
                            positions,
                        )
                    )
    notices_df = licenses.find_notices(
        documents(spark, texts), templates, percent
    ).drop("label", "base")
    assert sorted(map(tuple, notices_df.collect())) == expected


def test_scan_reports_match_positions_and_labels(spark):
    texts = [
        f"{generate_text(random.Random(1), 20_000)} Released UNDER the\nMIT license. cc-by-nc CC BY NC",
        "the license, MIT, under which",
        "Permission is granted, free of charge, to any person obtaining a copy of this software. All rights reserved.",
        "Apache License, Version 20",
    ]
    scan_df = licenses.scan_licenses(unruly(documents(spark, texts + EDGE_CASE_TEXTS)))
    assert [tuple(row)[1:] for row in by_id(scan_df)] == [
        (20_011, 3, 20_001, 20_008, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (5, 0, None, None, "", "mit", 1.0),
        (18, 0, None, None, "", "all-rights-reserved,mit", 1.0),
        *(
            (len(words_of(text)), 0, None, None, "", "", 0.0)
            for text in texts[-1:] + EDGE_CASE_TEXTS
        ),
    ]
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop",
        scan_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="templates"):
        licenses.scan_licenses(documents(spark, ["a"]), [Template("none", "...")])
