"""Test language identification on held-out text in synthetic languages, some closely related."""

import numpy as np
import pytest

from starmart.llm.languages import fit_language_identifier, fit_svm
from tests.llm.support import TextGenerator, make_documents, make_documents_with_ids
from tests.support import table


def make_training_data(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return table(
        spark, "doc_id BIGINT, text STRING, lang STRING", rows_with_ids
    ).coalesce(2)


def test_svm_maximizes_margin():
    examples = [(np.array([1, 2]), np.float32(x)) for x in ([2, 0], [0, 1], [5, 5])]
    assert fit_svm(examples, penalty=100, epochs=20)[:3] == pytest.approx(
        [0, 0.5, 1], abs=1e-6
    )


def test_distinguishes_families_and_closely_related_languages(spark):
    alphabets = {"da": "aedgkrstø", "nb": "aedgkrstø", "sv": "aedgkrstö"}
    alphabets |= {"it": "aeiolmnc", "xx": "абвгде"}
    generators = {
        lang: TextGenerator(n, alphabet, 300)
        for n, (lang, alphabet) in enumerate(alphabets.items())
    }
    generators["nb"].vocabulary[::2] = generators["da"].vocabulary[::2]
    train_rows = [
        (generator.text(60), lang)
        for lang, generator in generators.items()
        for _ in range(60)
    ]
    train_rows += [
        (None, "fr"),
        ("123", "fr"),
        ("unlabelled", None),
        *[train_rows[0]] * 20,
    ]
    identifier = fit_language_identifier(
        make_training_data(spark, train_rows), examples_per_side=50
    )

    test_rows = [
        (generator.text(30), lang)
        for lang, generator in generators.items()
        for _ in range(20)
    ]
    test_rows += [
        (f"{generators['it'].text(500)} {generators['sv'].text(40_000)}", "sv")
    ]
    test_rows += [(None, "und"), (None, "und"), ("", "und"), ("12 + 3 🚗", "und")]
    predictions = identifier.predict(
        make_documents_with_ids(spark, [(None, text) for text, _ in test_rows])
    ).collect()
    assert [row.lang_pred for row in predictions] == [lang for _, lang in test_rows]
    assert {row.family for row in predictions} == {
        "Germanic",
        "Romance",
        "xx alone",
        None,
    }
    assert all(
        0.5 < row.score <= 1 if row.family else row.score == 0 for row in predictions
    )


@pytest.mark.parametrize(
    ("known", "expected"), [([], "und"), ([("hello", "en")], "en")]
)
def test_handles_empty_or_single_language_training_data(spark, known, expected):
    identifier = fit_language_identifier(make_training_data(spark, known))
    assert (
        identifier.predict(make_documents(spark, ["a"])).first().lang_pred == expected
    )
    assert identifier.predict(make_documents(spark, [])).count() == 0
