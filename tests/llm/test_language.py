"""Tests for language identification. The generated rows use synthetic languages."""

import zlib

import numpy as np
import pytest

from rowcast.frames import create_local_dataframe
from rowcast.llm.language import fit_language_model
from rowcast.llm.queries.documents import document_languages
from rowcast.llm.queries.tables import DOCUMENTS
from tests.llm.support import (
    TextGenerator,
    create_documents_df,
    add_conflicting_columns,
)
from tests.support.tables import collect_sorted_tuples, write_table

LABELLED_TEXT_SCHEMA = "lang string, text string"
ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghij", "cc": "абвгд"}
VOCABULARY = [b"ab", b" a", b"cde", b"ij", "аб".encode()]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, TextGenerator(seed, alphabet).text(80))
        for lang, alphabet in ALPHABETS.items()
        for seed in (1, 2)
    ]
    rows += [(None, "zzz"), ("aa", None), ("aa", ""), ("wordless", "123"), rows[0]]
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, LABELLED_TEXT_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, VOCABULARY)


def predictions(spark, model, texts):
    predictions_df = create_documents_df(spark, texts).select(
        "doc_id", model.predict("text").alias("best")
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(predictions_df.select("doc_id", "best.*"))
    ]


def test_identifies_language_of_unseen_words_case_insensitively(spark, model):
    texts = [
        TextGenerator(9, alphabet).text(12).upper() for alphabet in ALPHABETS.values()
    ]
    assert predictions(spark, model, texts) == [
        (lang, pytest.approx(1)) for lang in ALPHABETS
    ]
    assert model.languages == list(ALPHABETS)
    assert model.probabilities.sum(axis=1) == pytest.approx(1)


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_language_model(labelled.repartition(5), VOCABULARY)
    assert np.allclose(refitted_model.probabilities, model.probabilities)


def test_training_favours_whole_word_tokens(spark):
    model = fit_language_model(
        create_local_dataframe(spark, [("x", "abc " * 100)], LABELLED_TEXT_SCHEMA),
        [b" abc", b"bc"],
    )
    assert model.probabilities.max() > 0.95


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = TextGenerator(9, ALPHABETS["aa"]).text(50_000) + " " + "ij" * 400_000
    texts = [None, "", " 12 ?! ", "€ — ²", long_text, "字"]
    *actual, (language, score) = predictions(spark, model, texts)
    assert actual == [("und", 0)] * 4 + [("bb", 1)]
    assert language in ALPHABETS and 1 / 3 <= score <= 1


def test_tie_resolves_to_first_language(spark):
    model = fit_language_model(
        create_local_dataframe(
            spark, [("b", "same"), ("a", "same")], LABELLED_TEXT_SCHEMA
        ),
        [],
    )
    assert predictions(spark, model, ["same"]) == [("a", 0.5)]


def test_handles_empty_tables(spark, model):
    empty_model = fit_language_model(
        create_local_dataframe(spark, [], LABELLED_TEXT_SCHEMA), VOCABULARY
    )
    assert predictions(spark, empty_model, ["text"]) == [("und", 0)]
    assert predictions(spark, model, []) == []


def test_query_is_accurate_on_held_out_documents_with_masked_labels(
    spark, corpus_dir, tmp_path
):
    rows = collect_sorted_tuples(DOCUMENTS.read(spark, corpus_dir))
    held_out_flags = [zlib.crc32(str(row[0]).encode()) % 3 == 1 for row in rows]
    masked_rows = [
        (*row[:2], "xx", *row[3:]) if is_held_out else row
        for row, is_held_out in zip(rows, held_out_flags)
    ]
    write_table(tmp_path, DOCUMENTS, masked_rows)
    actual = collect_sorted_tuples(document_languages(spark, str(tmp_path)))
    assert [row[1] for row in actual] == held_out_flags
    assert (
        np.mean(
            [row[2] == expected[2] for row, expected in zip(actual, rows) if row[1]]
        )
        > 0.98
    )
