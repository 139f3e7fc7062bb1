"""Tests comparing token attribution with a brute-force intersection of tokens and sections."""

import random

import pytest

from quadflow.llm import queries
from quadflow.llm.token_counts import ATTRIBUTION_RULES, count_tokens, concat_fields
from tests.builders import frame, rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    make_edge_case_rows,
    run_reference_query,
    with_conflicting_columns,
)

SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id long, text string, sections array<struct<name:string, start:int, end:int>>"
)


def brute_force_token_counts(
    spans: list[tuple], sections: list[tuple], rule: str
) -> tuple:
    section_positions, covered_positions = [], set()
    for start, end in sorted(sections):
        section_positions.append(set(range(start, end)) - covered_positions)
        covered_positions |= section_positions[-1]
    counts = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in spans:
        overlaps = {
            index: size
            for index, positions in enumerate(section_positions)
            if (size := len(positions & set(range(start, end))))
        }
        n_outside += not overlaps
        n_crossing += bool(overlaps) and max(overlaps.values()) < end - start
        for index, size in overlaps.items():
            section_by_rule = {
                "first": min(overlaps),
                "last": max(overlaps),
                "majority": max(overlaps, key=overlaps.get),
            }
            counts[index] += (
                size / sum(overlaps.values())
                if rule == "split"
                else index == section_by_rule[rule]
            )
    return len(spans), n_crossing, n_outside, *counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rule_matches_brute_force(spark, tokenizer, rule):
    rng, values = random.Random(3), []
    for doc_id in range(300):
        text = "".join(
            rng.choices(
                [" international", " of", "é", "🙂", "\n\n", " 2024"],
                k=rng.randrange(12),
            )
        )
        starts = [rng.randint(-3, len(text) + 3) for _ in range(rng.randrange(7))]
        values.append(
            (
                doc_id,
                text,
                [("part", start, start + rng.randint(-2, 14)) for start in starts],
            )
        )
    actual = sorted(
        count_tokens(
            frame(spark, SECTIONED_DOCUMENT_SCHEMA, values), "sections", rule
        ).collect()
    )
    for row, (_, text, sections) in zip(actual, values, strict=True):
        expected = brute_force_token_counts(
            tokenizer.encode(text).offsets, [section[1:] for section in sections], rule
        )
        counts = (
            row.n_tokens,
            row.n_crossing,
            row.n_outside,
            *[section.tokens for section in row.sections],
        )
        assert counts == pytest.approx(expected)


def test_sample_section_counts_sum_to_document_token_counts(spark, sample, tokenizer):
    counts_df = queries.section_token_counts(spark, sample)
    texts = run_reference_query(sample, "SELECT doc_id, text FROM documents")
    expected = [(doc_id, len(tokenizer.encode(text))) for doc_id, text in texts]
    assert (
        rows(
            counts_df.filter("lead_tokens + body_tokens + closing_tokens = n_tokens"),
            "doc_id",
            "n_tokens",
        )
        == expected
    )


def test_counts_field_tokens_within_concatenated_text(spark):
    df = frame(
        spark,
        "question string, answer string",
        [("Why not", "Because it rains"), (None, "Yes")],
    )
    counts_df = count_tokens(
        concat_fields(df, "question", "answer", separator="? "), "sections"
    )
    actual = rows(counts_df, "text", "sections.tokens", "n_crossing", "n_outside")
    assert actual == [
        ("? Yes", [0, 1], 1, 1),
        ("Why not? Because it rains", [2, 3], 1, 1),
    ]


def test_null_sections_and_bounds_leave_tokens_unattributed(spark):
    df = frame(
        spark,
        SECTIONED_DOCUMENT_SCHEMA,
        [(1, "a b", None), (2, "a b", [None, ("x", None, 2), (None, 0, 1)])],
    )
    assert rows(
        count_tokens(df, "sections"), "doc_id", "sections.tokens", "n_outside"
    ) == [(1, [], 2), (2, [1], 1)]


def test_preserves_edge_case_rows_and_extra_columns(spark, tokenizer):
    df = concat_fields(
        with_conflicting_columns(documents(spark, make_edge_case_rows()), "n_tokens"),
        "text",
    )
    counts_df = count_tokens(df, "sections")
    assert_preserves_conflicting_columns(counts_df)
    expected_counts = sorted(
        len(tokenizer.encode(text or "")) for _, text in make_edge_case_rows()
    )
    assert rows(counts_df, "n_tokens", "sections.tokens") == [
        (count, [count]) for count in expected_counts
    ]
    assert count_tokens(df.limit(0), "sections").count() == 0
