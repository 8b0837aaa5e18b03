"""Tests for language identification and quality scoring."""

import numpy as np
import pytest

from starmart.llm.gru import PADDING_ID, ByteTagger
from starmart.llm.language import identify_languages, train_language_model
from starmart.llm.quality import estimate_prior, score_quality, train_quality_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# Two synthetic languages that map the digits in the generated text to different alphabets.
ALPHABETS = {
    "latin": str.maketrans("0123456789", "abcdefghij"),
    "greek": str.maketrans("0123456789", "αβγδεζηθικ"),
}


def generate_text_in_language(language: str, seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).translate(ALPHABETS[language])


def test_bptt_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteTagger(3, 4, rng)
    segments = rng.integers(0, 5, (7, 6))
    labels = rng.integers(0, 3, 6)
    network.to_class *= 10
    segments[4:, 0] = PADDING_ID

    def compute_loss() -> float:
        probabilities = network.probabilities(segments)[
            labels, :, np.arange(len(labels))
        ]
        return -np.log(probabilities[segments.T != PADDING_ID].astype(float)).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(segments, labels), strict=True
    ):
        step = 1e-3 * np.sign(gradient)
        weight += step
        loss_plus = compute_loss()
        weight -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )
        weight += step


def test_language_prediction_depends_only_on_full_text(spark):
    labelled = [
        (generate_text_in_language(language, seed, 30), language)
        for language in ALPHABETS
        for seed in range(20)
    ]
    labelled += [
        (None, "latin"),
        ("", "empty"),
        ("unlabelled", None),
        *labelled[:1] * 20,
    ]
    model = train_language_model(
        create_df(spark, "text string, lang string", labelled), steps=40
    )
    mostly_greek = f"{generate_text_in_language('latin', 1, 2_000)} {generate_text_in_language('greek', 2, 20_000)}"
    texts = [
        generate_text_in_language("latin", 99, 5),
        generate_text_in_language("latin", 99, 5),
        mostly_greek,
        None,
        "",
        "12 ! 😀",
    ]
    docs = with_conflicting_columns(
        create_df(spark, "no int, text string", enumerate(texts))
    )

    rows = identify_languages(docs, model).orderBy("no").collect()

    assert model.languages == ("greek", "latin")
    assert [row.lang_pred for row in rows] == [
        "latin",
        "latin",
        "greek",
        "und",
        "und",
        "und",
    ]
    assert rows[0].score == pytest.approx(rows[1].score) and [
        row.score for row in rows[3:]
    ] == [0, 0, 0]
    assert (
        rows[2].byte_share == pytest.approx(0.944, abs=0.01) and rows[2]["id"] == "mine"
    )
    assert identify_languages(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0.0)), ([("abc", "only")], ("only", 1.0))]
)
def test_model_handles_zero_or_one_language(spark, labelled, expected):
    model = train_language_model(create_df(spark, "text string, lang string", labelled))
    predictions = identify_languages(
        create_df(spark, DOCUMENT_SCHEMA, [(None, "xyz")]), model
    )
    assert_rows_equal(predictions.select("lang_pred", "score"), [expected])


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_estimates_class_prior_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    means = np.zeros(4_000), np.where(np.arange(4_000) < 4_000 * prior, 0, 4)
    positives, mixture = (
        np.column_stack((rng.normal(mean), np.ones(4_000))) for mean in means
    )
    assert estimate_prior(positives, mixture, steps=200) == pytest.approx(
        prior, abs=0.04
    )


def test_rejects_low_quality_text_without_negative_labels(spark):
    high_quality = [
        generate_text_in_language("latin", seed, 20 + seed) for seed in range(150)
    ]
    low_quality = [text.upper().replace(" ", "!! ") for text in high_quality[:25]] + [
        f"buy{'s' * i} " * 60 for i in range(25)
    ]
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [*enumerate(high_quality + low_quality), (900, None), (None, high_quality[0])],
    )
    trusted = create_df(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in (*range(0, 150, 2), 0, 900, None, 12345)],
    )
    model = train_quality_model(with_conflicting_columns(docs), trusted)

    spam_with_clean_prefix = f"{high_quality[-1]} {'SALE!! ' * 100_000}"
    expected = [
        (generate_text_in_language("latin", 999, 50), 1),
        (spam_with_clean_prefix, 0),
        (None, 0),
        ("", 0),
        (" ", 0),
    ] * 2
    scored = score_quality(
        with_conflicting_columns(
            create_df(spark, "text string, predicted int", expected)
        ),
        model,
    )
    assert model.prior == pytest.approx(0.75, abs=0.08)
    assert_rows_equal(
        scored.filter("id = 'mine'").select("text", "predicted"), expected
    )
    scored_edge_cases = score_quality(
        create_df(spark, DOCUMENT_SCHEMA, enumerate(EDGE_CASE_TEXTS)), model
    )
    assert all(0 <= row.score <= 1 for row in scored_edge_cases.collect())


def test_rejects_no_text_without_trusted_documents(spark):
    empty_df = create_df(spark, DOCUMENT_SCHEMA, [])
    model = train_quality_model(empty_df, empty_df)
    assert score_quality(empty_df, model).isEmpty()
    assert_rows_equal(
        score_quality(create_df(spark, DOCUMENT_SCHEMA, [(1, "A!!")]), model),
        [(1, "A!!", 0.5, 1)],
    )
