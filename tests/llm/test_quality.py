"""Tests for the quality classifier on held-out documents and mixed-quality text."""

import pytest
from pyspark.sql import functions as F

from quadflow.llm import queries
from quadflow.llm.fitting import is_held_out
from quadflow.llm.quality import fit_quality_model, score_quality
from tests.builders import frame, rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark, sample):
    return queries.read_corpus_table(spark, sample).join(
        queries.read_corpus_table(spark, sample, "labels"), "doc_id"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(labelled, labelled.filter(~is_held_out()))


def test_classifies_held_out_documents_of_both_classes(spark, sample, labelled, model):
    scored_df = queries.quality_scores(spark, sample).join(labelled, "doc_id")
    assert rows(scored_df, "doc_id", "score") == rows(
        score_quality(labelled, model), "doc_id", "score"
    )
    assert scored_df.filter(
        "score NOT BETWEEN 0 AND 1 OR predicted <> int(score >= 0.7)"
    ).isEmpty()
    (_, false_positive_rate), (_, true_positive_rate) = rows(
        scored_df.filter("held_out").groupBy("quality").avg("predicted")
    )
    assert false_positive_rate < 0.1 and true_positive_rate > 0.95


def test_lines_are_scored_individually_and_weighted_by_length(spark, labelled, model):
    texts = rows(
        labelled.filter(is_held_out() & (F.length("text") > 1500)), "quality", "text"
    )
    bad_lines, good_lines = (
        [line for line in text.split("\n") if len(line) > 100]
        for _, text in (texts[0], texts[-1])
    )
    (row,) = score_quality(
        documents(spark, [(1, "\n".join(good_lines + bad_lines))]), model
    ).collect()
    weights = [len(line) + 1 for line in good_lines + bad_lines]
    assert row.line_scores[0] > 0.8 and row.line_scores[-1] < 0.2
    assert row.score == pytest.approx(
        sum(w * s for w, s in zip(weights, row.line_scores)) / sum(weights), abs=1e-5
    )


def test_preserves_edge_case_rows_and_extra_columns(spark, model):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "judged"
    )
    scored_df = score_quality(df, model)
    assert_preserves_conflicting_columns(scored_df)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )
    assert len(set(rows(scored_df.filter("text IS NULL OR text = ''"), "score"))) == 1
    assert rows(scored_df, "text", "score") == rows(
        score_quality(df.coalesce(1), model), "text", "score"
    )
    assert score_quality(df.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(901, None), (None, 1), (902, 7), (5, 0)]])
def test_score_defaults_to_half_without_valid_labels(spark, labels):
    df = documents(spark, make_edge_case_rows())
    model = fit_quality_model(df, frame(spark, "doc_id long, quality int", labels))
    assert set(rows(score_quality(df, model), "score", "predicted")) == {(0.5, 0)}


def test_trains_on_edge_case_rows(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    labels_df = frame(
        spark,
        "doc_id long, quality int",
        [(901, 0), (902, 0), (905, 1), (907, 1), (907, 1), (908, 1)],
    )
    scored_df = score_quality(
        df, fit_quality_model(df, with_conflicting_columns(labels_df))
    )
    assert rows(scored_df.filter("doc_id IN (901, 905)"), "doc_id", "predicted") == [
        (901, 0),
        (905, 1),
    ]
