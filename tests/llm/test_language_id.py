"""Tests for nearest-centroid language identification."""

from zlib import crc32

import numpy as np
import pytest

from billweave.llm import language_id
from billweave.llm.jobs import language_predictions, read_documents
from billweave.llm.language_id import (
    FEATURES,
    fit_languages,
    identify_languages,
    tf_idf,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows

LATIN = "ba ce di fo gu".split()
CYRILLIC = "да ку ми ро ле".split()
NORDIC = "skå øy hæ tj rn".split()


@pytest.fixture(scope="module")
def labelled():
    """Return labelled training rows, including a synthetic language written in two scripts."""
    variants = [("two", LATIN), ("two", CYRILLIC), ("north", NORDIC)]
    rows = [
        (n, generate_text(n, 80, variants[n % 3][1]), variants[n % 3][0])
        for n in range(90)
    ]
    return [
        *rows,
        (90, generate_text(90, 50), None),
        (91, "123 ...", "digits"),
        (92, None, "north"),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_languages(documents(spark, labelled), sample_per_language=20)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    rows = (
        language_predictions(spark, medium_dir)
        .join(read_documents(spark, medium_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark, model):
    texts = [
        generate_text(100, 80, syllables)
        for syllables in (LATIN, CYRILLIC, NORDIC, "αβ γδ εζ ηθ".split())
    ]
    actual = identify_languages(documents(spark, enumerate(texts)), model).selectExpr(
        "doc_id", "lang", "score > 0.9"
    )
    assert_rows(
        actual,
        [(0, "two", True), (1, "two", True), (2, "north", True), (3, "und", False)],
    )
    assert set(model.languages) == {"two", "north"}


def test_model_is_independent_of_row_order(spark, model, labelled):
    refit_model = fit_languages(
        documents(spark, labelled[::-1]), sample_per_language=20
    )
    assert refit_model.languages == model.languages and np.array_equal(
        refit_model.centroids, model.centroids
    )


def test_nearest_language_is_undetermined_only_for_text_without_letters(spark, model):
    rows = [(1, "12 \u0301 ² 🙂"), *make_edge_case_rows()]
    actual = identify_languages(documents(spark, rows), model).selectExpr(
        "doc_id", "nearest_lang != 'und'"
    )
    assert_rows(
        actual, [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    )


def test_tf_idf_is_independent_of_window_size(monkeypatch):
    text = generate_text(1, 100)
    idf = np.ones(FEATURES, np.float32)
    expected = tf_idf(text, idf)
    monkeypatch.setattr(language_id, "_WINDOW_CHARACTERS", 7)
    assert np.array_equal(tf_idf(text, idf), expected)


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_languages(documents(spark, []))
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model),
        [(1, "und", 0.0, True, "und")],
    )
