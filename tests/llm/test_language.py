"""Tests for language identification on held-out text and rejection of unknown languages."""

import pytest

from odowatch.llm import language
from odowatch.llm.language import (
    LanguageTrainingConfig,
    fit_languages,
    identify_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

# The "mixed" label covers two different scripts, so it needs more than one centroid.
LABELS = {"en": "en", "de": "mixed", "ru": "mixed"}


def texts(seed, texts_per_style, num_words):
    generators = {style: TextGenerator(seed, style) for style in LABELS}
    return [
        (generators[style].text(num_words), LABELS[style])
        for style in LABELS
        for _ in range(texts_per_style)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*texts(1, 100, 60), ("unlabelled", None), (None, "fr"), ("1 2 3", "es")]
    return fit_languages(
        documents(spark, [(n, *row) for n, row in enumerate(rows)]),
        LanguageTrainingConfig(80),
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [(n, *row) for n, row in enumerate(texts(2, 40, 25))]
    predictions = collect_by_id(
        identify_language(documents(spark, rows), model)
    ).values()
    assert all(
        row["language"] == row["lang"] and 0.3 < row["score"] <= 1
        for row in predictions
    )
    assert set(model.languages) == {"en", "mixed"}


def test_prediction_uses_full_text(spark, model):
    text = f"{TextGenerator(3, 'ru').text(1000)} {TextGenerator(3).text(50_000)}"
    assert (
        identify_language(documents(spark, [(1, text)]), model).first().language == "en"
    )


def test_handles_edge_cases_unknown_languages_and_conflicting_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "καλημέρα κόσμε, τι κάνεις σήμερα")]
    result = identify_language(
        with_conflicting_columns(documents(spark, rows), "score", "grams"), model
    )
    predictions = collect_by_id(result)
    for doc_id, row in predictions.items():
        has_letter = doc_id not in (0, 1, 2, 4)
        assert (row["nearest_language"] != "und") == has_letter
        assert 0 <= row["score"] <= has_letter
    assert predictions[None]["rejected"] and predictions[None]["language"] == "und"
    assert preserves_conflicting_columns(result, "grams")


def test_ngrams_do_not_cross_text_boundaries():
    batch = ["ab cd", "", "e", "?", "Fgh, ij!"]
    assert language._count_ngrams(batch).pack() == [
        language._count_ngrams([text]).pack()[0] for text in batch
    ]
    expected = sum(len(" ab cd ") - size + 1 for size in (2, 3, 4))
    assert language._count_ngrams(["ab, cd"]).values.sum() == expected


def test_fit_accepts_unlabelled_data_and_rejects_too_many_languages(spark):
    docs = documents(spark, [(1, "some text")])
    assert (
        identify_language(docs, fit_languages(docs)).first().nearest_language == "und"
    )
    labelled_docs = documents(spark, [(1, "a", label) for label in "abc"])
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(labelled_docs, LanguageTrainingConfig(max_languages=2))
