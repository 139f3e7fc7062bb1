"""Tests for PII detection. All addresses and numbers here are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quadflow.llm import crf, pii, queries, span_tagger
from quadflow.llm.fitting import is_held_out
from quadflow.llm.pii_formats import KINDS, find_strict_spans
from tests.builders import frame, rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + position % 2)) for position, digit in enumerate(digits)
            )
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return (
            10 <= len(digits) <= 15
            if kind == "phone"
            else kind == "email" or max(map(int, value.split("."))) < 256
        )

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample):
    return pii.fit_tagger(
        queries.read_corpus_table(spark, sample).filter(~is_held_out())
    )


def test_strict_patterns_match_reference_patterns():
    rng, kinds = random.Random(1), set()
    fragments = [
        *"a@..-+ (",
        "1.",
        "25.",
        "007",
        "256",
        "é",
        "b.c",
        "4111 1111 1111 1111",
        "+1 555",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(20)))
        assert sorted(
            find_strict_spans(text), key=lambda span: span.start
        ) == find_reference_spans(text)
        kinds |= {span[0] for span in find_reference_spans(text)}
    assert kinds == set(KINDS)
    assert find_strict_spans("@ " + "1" * 500_000 + " " + "9" * 5000 + ".1.1.1") == []


def test_report_includes_strict_spans_and_does_not_flag_clean_documents(spark, sample):
    texts = run_reference_query(sample, "SELECT doc_id, text FROM documents")
    for row, (_, text) in zip(
        sorted(queries.personal_data_spans(spark, sample).collect()), texts, strict=True
    ):
        expected = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected) for kind in KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(",")) and (
            re.search("[0-9]{3}|@", text) or expected or not row.spans
        )


def test_tagger_only_recall_on_held_out_documents(spark, full_sample, tagger):
    held_out_df = queries.read_corpus_table(spark, full_sample).filter(
        is_held_out() & F.col("text").rlike("[0-9]")
    )
    texts = [text for (text,) in rows(held_out_df, "text")]
    actual = {
        (index, *span) for index, span in pii.predict_spans(tagger, pa.array(texts))
    }
    expected = {
        (index, *span)
        for index, text in enumerate(texts)
        for span in find_reference_spans(text)
    }
    assert len(expected) > 100 and len(actual & expected) > 0.9 * len(expected)


def test_tagger_detects_alternate_formats_and_ignores_non_pii_numbers(spark, tagger):
    cases = {
        "Write to ann [at] example [dot] org for more.": "Write to [email] for more.",
        "Call (415) 555-2671 today, or else 415-555-2671.": "Call [phone] today, or else [phone].",
        "The host 10[.]20[.]30[.]40 is down": "The host [ip] is down",
        "The card 4111.1111.1111.1111 was used": "The card [card] was used",
        "Use +1 (605) 555-9305 4111111111111111 to pay": "Use [phone] [card] to pay",
        "Ask 4111111111111111@example.com now": "Ask [email] now",
    }
    non_pii_text = "On 2024-03-01 at 12:30:00 we paid 1,299.00 at example.com for order 4111111111111112"
    result_df = pii.detect_pii(
        documents(spark, list(enumerate([*cases, non_pii_text]))), tagger
    )
    assert dict(
        rows(result_df.select("text", pii.redact("text", "spans")))
    ) == cases | {non_pii_text: non_pii_text}


def test_detects_spans_across_window_boundaries(tagger):
    phone = "(415) 555-2671"
    filler = generate_text(random.Random(2), 200)
    starts = range(2 * span_tagger.STRIDE - len(phone) - 1, 2 * span_tagger.STRIDE + 2)
    texts = pa.array([f"{filler[: start - 1]} {phone} {filler}" for start in starts])
    expected = [("phone", start, start + len(phone)) for start in starts]
    assert list(pii.predict_spans(tagger, texts)) == list(enumerate(expected))


def test_skipping_non_entity_text_matches_full_viterbi_decoding():
    tagger = span_tagger.SpanTagger.untrained(kinds=1)
    rng = np.random.default_rng(4)
    tagger.network.readout[:] *= 30
    tagger.transitions[:] = rng.normal(size=(3, 3))
    texts = pa.array([generate_text(random.Random(4), 100)[: span_tagger.STRIDE]])
    margin = span_tagger.MARGIN
    window = np.pad(
        span_tagger.to_symbols(texts)[0], margin, constant_values=span_tagger.PADDING
    )
    emissions = tagger.network.scores(window[:, None])[margin - 1 : 1 - margin, :, 0]
    emissions[[0, -1], 0] = 1000
    labels = crf.viterbi(emissions, tagger.transitions, np.array([0, len(emissions)]))[
        1:-1
    ]
    tagged_positions = [
        position
        for _, _, start, end in tagger.spans(texts)
        for position in range(start, end)
    ]
    assert tagged_positions == np.flatnonzero(labels).tolist() and 0 < len(
        tagged_positions
    ) < len(labels)


def test_tagger_learns_from_labelled_spans(spark):
    rng = random.Random(5)
    values = [
        (None, None),
        ("x", [None, ("phone", None, 1), ("name", 0, 1), ("ip", 0, 9)]),
    ]
    for _ in range(100):
        prefix = generate_text(rng, 12)
        values.append(
            (
                f"{prefix} 030/1234567 {generate_text(rng, 12)}",
                [("phone", len(prefix) + 1, len(prefix) + 12)],
            )
        )
    labelled_df = frame(
        spark,
        "text string, marks array<struct<kind:string, start:int, end:int>>",
        values,
    )
    tagger = pii.fit_tagger(labelled_df, F.col("marks"), steps=250)
    result_df = pii.detect_pii(
        documents(spark, [(1, "solu tare 089/7654321 kane dovu")]), tagger
    )
    assert rows(result_df, "spans") == [([("phone", 10, 21, False)],)]


def test_preserves_edge_case_rows_and_extra_columns(spark, tagger):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "spans", "found"
    )
    for model in (tagger, pii.fit_tagger(df), pii.fit_tagger(df.limit(0))):
        result_df = pii.detect_pii(df, model)
        assert_preserves_conflicting_columns(result_df)
        assert rows(result_df.select("doc_id", pii.redact("text", "spans"))) == rows(
            df, "doc_id", "text"
        )
    assert pii.detect_pii(df.limit(0), tagger).count() == 0
