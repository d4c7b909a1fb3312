import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coldframe.llm import kneser_ney, language, quality, toxicity
from coldframe.llm.corpus import stored
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, documents, generate_text, unruly


def make_labels(spark, label_col, values):
    return stored(
        spark.createDataFrame(enumerate(values), f"doc_id long, {label_col} int")
    )


@pytest.fixture(scope="module")
def abuse(spark):
    """Return a corpus and a toxicity model fitted on it.

    Every fifth text contains synthetic insults: a stem with varying suffixes, or a bigram that clean texts reverse.
    """
    rng = random.Random(1)

    def make_text(doc_id):
        if doc_id % 5:
            phrase = generate_text(rng, 1) if doc_id % 2 else "turnip rotten"
        else:
            phrase = f"grox{rng.randrange(10**6)}" if doc_id % 2 else "rotten turnip"
        return " ".join(f"{generate_text(rng, 15)} {phrase}" for _ in range(4))

    texts = [make_text(doc_id) for doc_id in range(500)]
    labels_df = make_labels(
        spark, "toxic", [int(doc_id % 5 == 0) for doc_id in range(400)] + [None] * 20
    )
    corpus = stored(
        unruly(documents(spark, [*texts, generate_text(rng, 30_000), *EDGE_CASE_TEXTS]))
    )
    return corpus, toxicity.fit_toxicity(corpus, unruly(labels_df))


def test_classifies_toxicity_of_unseen_texts(abuse):
    scores = [row.score for row in by_id(toxicity.score_toxicity(*abuse))]
    assert [doc_id for doc_id, score in enumerate(scores) if score >= 0.5] == list(
        range(0, 500, 5)
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[501:505] == [0, 0, 0, 0]


def test_toxicity_filter_preserves_columns(abuse):
    filtered_df = toxicity.drop_toxic(*abuse)
    assert filtered_df.columns == abuse[0].columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(508) if n % 5 or n >= 500
    ]


def test_language_model_probabilities_sum_to_one_in_every_context(abuse):
    models = abuse[1].languages
    tokens = np.arange(len(models.vocabulary) + 2)
    for context in tokens:
        log_probs = kneser_ney.log_probabilities(
            models, context << kneser_ney.TOKEN_BITS | tokens
        )
        assert np.exp(log_probs).sum(axis=1) == pytest.approx([1, 1])


def test_class_models_fall_back_to_pooled_kneser_ney_without_evidence(spark):
    train_df = documents(spark, ["a b a b", "c b"]).withColumn("label", F.col("doc_id"))
    models = kneser_ney.fit_class_models(
        train_df, kneser_ney.SmoothingConfig(min_word_count=1, min_bigram_count=1)
    )
    a = models.vocabulary["a"]
    b = models.vocabulary["b"]
    # 2 of the 6 distinct bigrams end in "b", 4 of the 5 tokens are observed, and "a" occurs twice, always before "b".
    continuation_prob = (2 - 0.75 + 0.75 * 4 / 5) / 6
    expected = (2 - 0.75) / 2 + 0.75 / 2 * continuation_prob
    log_probs = kneser_ney.log_probabilities(
        models, np.array([a << kneser_ney.TOKEN_BITS | b])
    )
    assert np.exp(log_probs).ravel() == pytest.approx([expected, expected])


def test_duplicate_toxic_texts_do_not_bias_neutral_words(spark):
    rng = random.Random(5)
    neutral_text = generate_text(rng, 100)
    # "grox" is a made-up insult.
    texts = [f"{neutral_text} grox grox"] * 60 + [
        f"grox {generate_text(rng, 100)} grox" for _ in range(30)
    ]
    texts += [generate_text(rng, 100) for _ in range(200)]
    corpus = documents(spark, [*texts, " ".join(reversed(neutral_text.split()))])
    model = toxicity.fit_toxicity(
        corpus, make_labels(spark, "toxic", [int("grox" in text) for text in texts])
    )
    assert [
        row.doc_id
        for row in by_id(toxicity.score_toxicity(corpus, model))
        if row.score >= 0.5
    ] == list(range(90))


def test_toxicity_scores_are_zero_without_toxic_examples(spark):
    corpus = documents(spark, ["a b", "c"])
    model = toxicity.fit_toxicity(corpus, make_labels(spark, "toxic", [0]))
    assert [row.score for row in by_id(toxicity.score_toxicity(corpus, model))] == [
        0,
        0,
    ]


def test_identifies_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    # The first two synthetic languages use the same letters in a different order.
    syllables = {
        "aa": ["ab", "cd", "ef"],
        "bb": ["ba", "dc", "fe"],
        "cc": ["日", "本", "Жу"],
    }
    langs = list(syllables) * 30
    texts = [
        generate_text(rng, 20_000 if doc_id == 89 else 8, syllables[lang])
        for doc_id, lang in enumerate(langs)
    ]
    corpus = documents(spark, [*texts, None, "", "12 ?! \U0001f600", "ЖУ"]).withColumn(
        "lang", F.get(F.lit(langs[:60]), F.col("doc_id").cast("int"))
    )
    rows = by_id(
        language.identify_languages(
            unruly(corpus), language.fit_languages(unruly(corpus))
        )
    )
    assert [row.lang_pred for row in rows] == [*langs, "und", "und", "und", "cc"]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )


@pytest.mark.parametrize(
    "langs, expected", [(["y", "x"], ("x", 0.5)), ([None, None], ("und", 0))]
)
def test_tied_or_unknown_languages(spark, langs, expected):
    corpus = documents(spark, ["same", "same"]).withColumn(
        "lang", F.lit(langs).cast("array<string>")[F.col("doc_id")]
    )
    predictions_df = language.identify_languages(corpus, language.fit_languages(corpus))
    assert by_id(predictions_df) == [(0, *expected), (1, *expected)]


def test_predicts_quality_grades_of_unseen_texts(spark):
    rng = random.Random(3)
    noise_rates = {1: 0.9, 2: 0.5, 4: 0.2, 7: 0.0}
    grades = list(noise_rates) * 100
    # Inject noise into synthetic texts: the lower the grade, the more words are corrupted.
    texts = [
        " ".join(
            word + "###" * (rng.random() < noise_rates[grade])
            for word in generate_text(rng, 200).split()
        )
        for grade in grades
    ]
    corpus = stored(
        unruly(documents(spark, [*texts, generate_text(rng, 30_000), *EDGE_CASE_TEXTS]))
    )
    model = quality.fit_quality(
        corpus,
        unruly(make_labels(spark, "grade", [*grades[:320], None])),
        max_examples=300,
    )
    assert (
        model.grades.tolist() == list(noise_rates)
        and (np.diff(model.thresholds) > 0).all()
    )

    rows = by_id(quality.score_quality(corpus, model, min_grade=3))
    holdout = list(zip(rows, grades))[320:]
    assert np.mean([abs(row.expected_grade - grade) for row, grade in holdout]) < 0.3
    assert (
        np.mean([(row.score >= 0.5) == (grade >= 3) for row, grade in holdout]) > 0.95
    )
    assert all(
        0 <= row.score <= 1 and 1 <= round(row.expected_grade, 9) <= 7 for row in rows
    )


def test_ordinal_loss_gradient_matches_finite_difference():
    rng = np.random.default_rng(4)
    features = quality._features(
        pa.array([generate_text(random.Random(seed), 9) for seed in range(8)])
    )
    params, direction = rng.normal(size=(2, (1 << quality.BUCKET_BITS) + 3))
    backward, central, forward = (
        quality._loss_and_gradient(
            features, np.arange(8) % 4, 1e-3, params + step * direction
        )
        for step in (-1e-5, 0, 1e-5)
    )
    assert (forward[0] - backward[0]) / 2e-5 == pytest.approx(
        central[1] @ direction, rel=1e-5
    )


@pytest.mark.parametrize("grade, expected", [(2, (2, 1)), (None, (None, None))])
def test_quality_with_single_or_missing_grade(spark, grade, expected):
    corpus = documents(spark, ["a"])
    model = quality.fit_quality(corpus, make_labels(spark, "grade", [grade]))
    assert by_id(quality.score_quality(corpus, model, min_grade=1)) == [(0, *expected)]
