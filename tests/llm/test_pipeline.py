"""Tests for each stage of the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quadflow.llm.queries import read_corpus_table
from quadflow.sources.scratch import materialize
from tests.builders import frame, rows
from tests.llm.corpora import (
    make_incompressible_documents,
    make_edge_case_rows,
    run_reference_query,
    with_conflicting_columns,
)
from tests.metrics import measured_stages, total

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean(sample) -> list[tuple]:
    """Return sample documents with no shared lines and no benchmark contamination."""
    return run_reference_query(
        sample,
        """SELECT * FROM documents d WHERE n_chars BETWEEN 800 AND 3000 AND doc_id < 400
        AND NOT EXISTS (FROM benchmark b WHERE contains(upper(d.text), upper(b.text)))
        AND NOT EXISTS (FROM documents o WHERE o.doc_id <> d.doc_id AND o.doc_id < 400
            AND (contains(o.text, left(d.text, 25)) OR contains(o.text, right(d.text, 25))))""",
    )


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(
    spark, sample, clean
):
    (benchmark_text,) = run_reference_query(
        sample, "SELECT text FROM benchmark WHERE item_id = 2"
    )[0]
    reversed_texts = [
        " ".join(reversed(text.split())) for _, text, lang, *_ in clean if lang == "en"
    ]
    footer = " ".join(reversed_texts[0].split()[:60])
    injected_texts = {
        2000: "1234 5678 ???",
        **{
            2010 + index: f"{reversed_texts[1 + index]}\n{footer}" for index in range(5)
        },
        2005: footer,
        2020: clean[0][1],
        2021: clean[1][1] + " more",
        2030: f"{reversed_texts[7]} {benchmark_text}",
    }
    docs_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        clean
        + [
            (doc_id, text, None, "planted", len(text))
            for doc_id, text in injected_texts.items()
        ],
    )
    docs_df = with_conflicting_columns(docs_df, "score", "n_lines")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, sample))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df, removed_ids = filtered_df, [
            *removed_ids,
            sorted(set(rows(docs_df, "doc_id")) - set(rows(filtered_df, "doc_id"))),
        ]
    assert removed_ids == [[(2000,)], [(2005,)], [(2020,), (2021,)], [(2030,)]]

    texts = [*reversed_texts[1:5], injected_texts[2014]]
    expected = clean + [
        (2010 + index, text, "en", "planted", len(text))
        for index, text in enumerate(texts)
    ]
    assert rows(docs_df, *docs_df.columns[:5]) == expected
    packed_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, sample)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert rows(packed_df.filter("doc_tokens = `sum(length)`"), "doc_id") == rows(
        docs_df, "doc_id"
    )


def test_line_deduplication_shuffles_each_text_once(large, sample):
    docs_df = make_incompressible_documents(
        large, count=20, chars=100_000, footer="=" * 40, footer_every=1
    )
    with measured_stages(large) as stage_metrics:
        cleaned_df = materialize(
            corpus_pipeline.drop_repeated_lines(large, docs_df, sample)
        )
    assert rows(cleaned_df.groupBy("n_chars").count()) == [(100_000, 19), (100_041, 1)]
    assert total(stage_metrics, "shuffleWriteBytes") < 1.2 * 20 * 100_000


@pytest.mark.parametrize(
    ("values", "packed"),
    [([], []), (make_edge_case_rows(), [None, 905, 906, 907, 908, 908])],
)
def test_end_to_end_with_empty_input_and_edge_case_rows(
    spark, sample, tmp_path, values, packed
):
    docs_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, "xx" if row[0] else None, None, None) for row in values],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    read_corpus_table(spark, sample, "benchmark").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    first_chunks_df = corpus_pipeline.run(spark, str(tmp_path)).filter(
        F.col("start") == 0
    )
    assert [doc_id for (doc_id,) in rows(first_chunks_df, "doc_id")] == packed
