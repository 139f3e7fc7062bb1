"""Tests for language identification on held-out documents and mixed-language text."""

import random

import pytest
from pyspark.sql import functions as F

from quadflow.llm import queries
from quadflow.llm.fitting import is_held_out
from quadflow.llm.language import fit_language_model, identify_languages
from tests.builders import frame, rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus(spark, sample):
    return queries.read_corpus_table(spark, sample)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus.filter(~is_held_out()))


def test_identifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    mislabelled_df = corpus.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        queries.predicted_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(corpus, "doc_id")
        .collect()
    )
    assert len(predictions) > 200 and all(0 <= row.score <= 1 for row in predictions)
    assert sum(row.lang == row.lang_pred for row in predictions) > 0.98 * len(
        predictions
    )


def test_labels_words_in_mixed_language_text(spark, corpus, model):
    rng, texts, expected = random.Random(1), [], []
    sources = rows(
        corpus.filter(
            is_held_out() & (F.length("text") > 1000) & ~F.col("text").rlike("[0-9|=]")
        )
    )
    for doc_id in range(200):
        runs = [
            (source[2], source[1].split()[40 : 40 + rng.randint(4, 15)])
            for source in rng.sample(sources, 4)
        ]
        texts.append((doc_id, " ".join(word for _, words in runs for word in words)))
        expected += [lang for lang, words in runs for _ in words]
    actual = rows(
        identify_languages(documents(spark, texts), model), "doc_id", "segments"
    )
    labels = [
        segment.lang
        for _, segments in actual
        for segment in segments
        for _ in range(segment.words)
    ]
    assert sum(
        label == lang for label, lang in zip(labels, expected, strict=True)
    ) > 0.96 * len(expected)


def test_context_disambiguates_word_shared_by_two_languages(spark, model):
    df = documents(spark, [(1, "42 les pour de dans avec"), (2, "los para de con por")])
    segments = rows(identify_languages(df, model), "doc_id", "segments")
    assert segments == [(1, [("fr", 1, 5)]), (2, [("es", 0, 5)])]


@pytest.mark.parametrize("languages", [["en"], ["en", "fr"]])
def test_labels_unknown_script_as_undetermined(spark, corpus, languages):
    model = fit_language_model(corpus.filter(F.col("lang").isin(languages)))
    df = documents(
        spark, [(1, "это другой язык 中文"), (2, "the and язык λόγος with which")]
    )
    expected = [
        (1, "en", 0, [("und", 0, 4)]),
        (2, "en", 0.6, [("en", 0, 2), ("und", 2, 2), ("en", 4, 2)]),
    ]
    identified_df = identify_languages(df, model).withColumn(
        "score", F.round("score", 1)
    )
    assert rows(identified_df, "doc_id", "lang_pred", "score", "segments") == expected


def test_preserves_edge_case_rows_and_extra_columns(spark, model):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "Segments"
    )
    identified_df = identify_languages(df, model)
    assert_preserves_conflicting_columns(identified_df)
    assert rows(identified_df, "doc_id", "text") == rows(df, "doc_id", "text")
    undetermined = rows(
        identified_df.filter("lang_pred = 'und'"), "doc_id", "score", "segments"
    )
    assert undetermined == [(doc_id, 0, []) for doc_id in (None, 901, 902, 903, 904)]
    assert identify_languages(df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        ([], ("und", 0)),
        ([("text", None), (None, "en"), ("1 2", "de")], ("und", 0)),
        ([("tekst", "nl")], ("nl", 1)),
    ],
)
def test_model_trained_on_zero_or_one_language(spark, labelled, expected):
    model = fit_language_model(frame(spark, "text string, lang string", labelled))
    assert rows(
        identify_languages(documents(spark, [(1, "some words")]), model),
        "lang_pred",
        "score",
    ) == [expected]
