"""Tests for language identification: held-out accuracy and agreement with an exact kernel reference."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from stocktake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from stocktake.llm.queries import document_languages
from stocktake.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, generate_text

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, str]]:
    rng = Random(2)
    return [
        (generate_text(rng, rng.randint(5, 80), lang), lang)
        for lang in SYLLABLES
        for _ in range(20)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_examples = [(None, "aa"), ("", "bb"), ("123", "dd"), ("unlabelled", None)]
    return fit_language_model(
        spark.createDataFrame(
            examples + examples[:5] + invalid_examples, LABELLED_SCHEMA
        ),
        ridge=0.1,
    )


def compute_kernel_matrix(row_texts: list[str], column_texts: list[str]) -> np.ndarray:
    def extract_char_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) + 3 - n)
        }

    row_ngrams = list(map(extract_char_ngrams, row_texts))
    column_ngrams = list(map(extract_char_ngrams, column_texts))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in column_ngrams]
            for a in row_ngrams
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    model, examples
):
    train_texts = [text for text, _ in examples]
    targets = np.array(
        [[lang == label for label in model.languages] for _, lang in examples], float
    )
    test_texts = [generate_text(Random(3), 30, lang) for lang in SYLLABLES]
    expected = compute_kernel_matrix(test_texts, train_texts) @ np.linalg.solve(
        compute_kernel_matrix(train_texts, train_texts)
        + 0.1 * np.eye(len(train_texts)),
        targets,
    )
    assert model.languages == ("aa", "bb", "cc")
    assert model.weights.times(test_texts) == pytest.approx(expected, abs=0.01)


def test_handles_edge_case_texts_and_column_collisions(spark, model):
    rng = Random(4)
    # Only the end of the long text contains identifiable language.
    texts = [
        None,
        "",
        "12 34 !",
        "🧪",
        generate_text(rng, 9, "bb").upper(),
        "-" * 500_000 + generate_text(rng, 50, "cc"),
        "漢字仮名交じり文です",
    ]
    docs = spark.createDataFrame(
        [(n, text, "old", "x") for n, text in enumerate(texts)] * 2,
        "n int, text string, Score string, row string",
    )
    scored = identify_languages(docs, model)
    assert scored.columns == ["n", "text", "row", "lang_pred", "score"]
    results = collect_sorted_rows(scored, "n", "lang_pred", "score")
    assert results[::2] == results[1::2]
    assert [row[1:] for row in results[:8]] == [("und", 0)] * 8
    assert [row[1] for row in results[8:12:2]] == ["bb", "cc"]
    filtered = filter_by_language(docs, model)
    assert (filtered.columns, collect_sorted_rows(filtered, "n", "Score")) == (
        docs.columns,
        [(4, "old"), (4, "old"), (5, "old"), (5, "old")],
    )
    assert collect_sorted_rows(filter_by_language(docs, model, wanted=["cc"]), "n") == [
        (5,),
        (5,),
    ]


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = spark.createDataFrame([("some words", None), ("42", None)], LABELLED_SCHEMA)
    model = fit_language_model(docs)
    assert (
        collect_sorted_rows(identify_languages(docs, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs, model)) == [
        ("some words", None)
    ]


def test_downsampling_retains_rare_language(spark):
    rng = Random(5)
    rows = [(generate_text(rng, 20, "aa"), "aa") for _ in range(600)] + [
        (generate_text(rng, 20, "cc"), "cc")
    ] * 400
    model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), landmarks=8, sample_rows=40
    )
    assert model.weights.times(
        [generate_text(rng, 20, "cc"), generate_text(rng, 20, "aa")]
    ).argmax(axis=1).tolist() == [1, 0]


def test_drops_unseen_latin_script_languages_and_keeps_short_and_mixed_texts(
    spark, larger_sample_dir
):
    # Synthetic Polish, Swahili, Finnish and Italian sentences, plus random letters.
    unseen_language_texts = [
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do małej restauracji przy rynku, gdzie podają najlepsze pierogi.",
        "Watoto walikwenda shuleni asubuhi na mapema kwa sababu mwalimu wao alitaka kuwafundisha hesabu.",
        "Eilen illalla menimme ystävien kanssa pieneen ravintolaan torin laidalle, jossa tarjoillaan kalakeittoa.",
        "Ieri sera siamo andati con gli amici in una piccola trattoria vicino alla piazza, dove servono la pasta.",
        "".join(Random(6).choices("abcdefghijklmnopqrstuvwxyz    ", k=300)),
    ]
    docs = read_table(spark, larger_sample_dir, "documents")
    model = fit_language_model(docs)
    sample_by_language = {
        lang: text[:600]
        for text, lang in collect_sorted_rows(
            docs.filter(length("text") > 600), "text", "lang"
        )
    }
    valid_texts = [
        "Avec.",
        "Die tz.",
        "Thanlyan of.",
        " ".join(sample_by_language.values()),
    ]
    texts = spark.createDataFrame(
        zip(unseen_language_texts + valid_texts), "text string"
    )
    assert {row.text for row in filter_by_language(texts, model).collect()} == set(
        valid_texts
    )
    assert filter_by_language(docs, model).count() == docs.count()


def test_held_out_accuracy(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = predictions.select(
        "doc_id", "held_out", "score", (col("lang") == col("lang_pred")).alias("right")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.right for row in rows if row.held_out]) >= 0.97
