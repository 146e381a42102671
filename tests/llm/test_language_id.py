"""Tests for language identification on synthetic languages."""

import numpy as np
import pytest

from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tripcast.llm.language_id import LanguageModel, fit_language_model


@pytest.fixture(scope="module")
def model(spark):
    # Add nine single-letter languages so that the Bloom filters need a second plane.
    rows = [
        *(
            (n, generate_text(n, 80, language), language)
            for language in LANGUAGES
            for n in range(20)
        ),
        *((0, f"{letter * 4} " * 9, letter) for letter in "αβγδεζηθι"),
        (0, f"{generate_text(0, 200)} {generate_text(1, 20, 'el')}", "ka"),
        (1, generate_text(2, 500, "el"), None),
        (None, None, "ka"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, rows, "lang string"), "language", "share"
        )
    )


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, model, output):
    expected = [*LANGUAGES] * 10 + ["ι", "el"]
    mixed_language_text = generate_text(0, 9_000) + generate_text(0, 20_000, "el")
    texts = [
        *(generate_text(("new", n), 4, expected[n]).upper() for n in range(30)),
        "ιιι",
        mixed_language_text,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "lang", "score")

    actual = collect_sorted_rows(model.predict(docs), "doc_id", "lang_pred", "score")

    assert [language for _, language, _ in actual] == expected
    assert all(0.5 < score <= 1 for *_, score in actual)
    model.save(spark, output)
    assert (
        collect_sorted_rows(
            LanguageModel.load(spark, output).predict(docs),
            "doc_id",
            "lang_pred",
            "score",
        )
        == actual
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "字"]), (8, "字")]

    actual = collect_sorted_rows(
        model.predict(documents(spark, rows)), "doc_id", "lang_pred", "score"
    )

    assert (
        actual[:5] == [(n, "und", 0.0) for n in range(5)]
        and actual[8:] == [(8, "ka", 0.0)] * 2
    )
    assert all(
        language in model.languages and 0 <= score <= 1
        for _, language, score in actual[5:]
    )


def test_corrects_for_false_positives_of_saturated_filter(spark, model):
    saturated_bits = np.random.default_rng(0).random(model.planes.shape[1]) < 0.95
    planes = (model.planes[:1] & 1) | saturated_bits.astype(np.uint8) << 1
    docs = documents(
        spark, [(1, f"{generate_text(0, 100)} {generate_text(0, 100, 'ру')}")]
    )

    for false_positive_rate, expected in [(0, "noise"), (0.95**3, "ka")]:
        noisy_model = LanguageModel(
            ["ka", "noise"], model.orders, planes, np.array([0, false_positive_rate])
        )
        assert noisy_model.predict(docs).first().lang_pred == expected


def test_predicts_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], "lang string")
    model = fit_language_model(empty_df)

    assert collect_sorted_rows(
        model.predict(documents(spark, [(1, "word")])), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert model.predict(empty_df).count() == 0
