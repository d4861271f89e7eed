"""Test language identification accuracy on held-out data."""

import random
import zlib

import numpy as np
import pytest

from ratehouse.llm import queries
from ratehouse.llm.language_id import (
    keep_known_languages,
    fit_language_filters,
    predict_language,
)
from tests.llm.corpora import documents, read_rows


def generate_language_text(rng: random.Random, language_id: int, num_words: int) -> str:
    """Generate text in a synthetic language. Languages share an alphabet but have their own syllables."""
    language_rng = random.Random(language_id)
    syllables = [
        "".join(
            language_rng.choices("abcdefghiklmnoprstuäé", k=language_rng.randint(2, 3))
        )
        for _ in range(25)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def filters(spark):
    """Fit filters for 11 languages, too many for one byte per cell. Each document also quotes a random language."""
    rng = random.Random(0)
    rows = [
        (
            i,
            f"{generate_language_text(rng, i % 11, 200)} {generate_language_text(rng, rng.randrange(11), 15)}",
            f"l{i % 11}",
        )
        for i in range(330)
    ]
    edge_case_rows = [
        (None, None, "l0"),
        (1, "", "l1"),
        (2, "123", "digits"),
        (3, generate_language_text(rng, 50, 500), None),
        rows[0],
    ]
    return fit_language_filters(documents(spark, rows + edge_case_rows, "lang string"))


def collect_predictions(spark, filters, texts) -> list[tuple]:
    docs_df = documents(spark, enumerate(texts))
    return [
        tuple(row[1])
        for row in sorted(
            docs_df.select("doc_id", predict_language(spark, filters)).collect()
        )
    ]


def test_predicts_language_of_unseen_texts_regardless_of_case_and_length(
    spark, filters
):
    rng = random.Random(1)
    texts = [generate_language_text(rng, i % 11, 8) for i in range(220)]
    texts += [
        generate_language_text(rng, 0, 20).upper(),
        f"{generate_language_text(rng, 5, 5000)} {generate_language_text(rng, 1, 100_000)}",
    ]
    predictions = collect_predictions(spark, filters, texts)
    assert [lang for lang, _ in predictions] == [f"l{i % 11}" for i in range(222)]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_only_texts_without_letters_are_undetermined(spark, filters):
    assert (
        collect_predictions(spark, filters, [None, "", " \n", "12 + 3 = 15 😀", "́"])
        == [("und", 0.0)] * 5
    )
    assert sorted(filters.languages) == sorted(f"l{i}" for i in range(11))
    for lang, score in collect_predictions(spark, filters, ["語", "чужой текст"]):
        assert lang in filters.languages
        assert 0 <= score < 0.1


def test_false_positives_do_not_favour_saturated_bloom_filter(spark, filters):
    cells = filters.cells.copy()
    cells[0] |= np.random.default_rng(0).random(cells.shape[1]) < 0.95
    fp_rates = np.array([(cells[0] & 1).mean() ** 3, *filters.false_positive_rates[1:]])
    rng = random.Random(2)
    true_lang = filters.languages[1]
    text = f"{generate_language_text(rng, int(true_lang[1:]), 400)} {''.join(rng.choices('абвгдежзиклмнопрст', k=1200))}"
    assert (
        collect_predictions(spark, filters._replace(cells=cells), [text])[0][0]
        == filters.languages[0]
    )
    assert (
        collect_predictions(
            spark, filters._replace(cells=cells, false_positive_rates=fp_rates), [text]
        )[0][0]
        == true_lang
    )


def test_drops_unknown_language_rows_and_preserves_columns(spark, filters):
    text = generate_language_text(random.Random(3), 4, 30)
    rows = [
        (1, text, "stated"),
        (None, text, None),
        (None, text, None),
        (2, "чужой текст", "l1"),
        (3, None, "l1"),
    ]
    docs_df = documents(spark, rows, "lang string")
    filtered_df = keep_known_languages(docs_df, filters)
    assert filtered_df.columns == docs_df.columns
    assert [row[:3] for row in filtered_df.collect()] == [
        (1, text, "stated"),
        (None, text, "l4"),
        (None, text, "l4"),
    ]


def test_empty_filters_predict_undetermined_and_drop_only_rows_without_letters(spark):
    empty_filters = fit_language_filters(documents(spark, [], "lang string"))
    assert collect_predictions(spark, empty_filters, ["some text"]) == [("und", 0.0)]
    assert collect_predictions(spark, empty_filters, []) == []
    docs_df = documents(spark, [(1, "some text", None), (2, "42", None)], "lang string")
    assert [
        row.doc_id for row in keep_known_languages(docs_df, empty_filters).collect()
    ] == [1]


def test_held_out_accuracy_on_medium_dataset(spark, datasets):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(datasets["medium"], "documents")
    }
    predictions = queries.predicted_languages(spark, datasets["medium"]).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
