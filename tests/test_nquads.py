"""Tests for N-Quads parsing. Malformed lines are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from quadflow.functions import nquads
from quadflow.operators import changes
from tests.builders import make_change_record, evaluate_column_function, records, rows

UNICODE_ESCAPE_PATTERN = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
IRI_PATTERN = rf'<(?:[^\x00-\x20<>"{{}}|^`\\]|{UNICODE_ESCAPE_PATTERN})*>'
TOKEN_PATTERN = re.compile(
    rf"""[ \t]*(?:(?P<i>{IRI_PATTERN})|(?P<b>_:[A-Za-z0-9_-]+)|(?P<d>\.)|(?P<c>\#.*)
        |(?P<l>"(?:[^"\\\r]|\\[tbnrf"'\\]|{UNICODE_ESCAPE_PATTERN})*"(?:\^\^{IRI_PATTERN}|@[A-Za-z]+(?:-[A-Za-z0-9]+)*)?)|(?P<x>[^ \t]))""",
    re.VERBOSE,
)


def parse_quads_with_tokenizer(text: str) -> dict[tuple, int]:
    """Tokenize the text and map each quad to its first line number. Return an empty dict if any line is malformed."""
    quads = {}
    for line_no, line in enumerate(text.split("\n"), 1):
        tokens = [
            token
            for token in TOKEN_PATTERN.finditer(line.removesuffix("\r"))
            if token.lastgroup != "c"
        ]
        if not re.fullmatch(
            "([ib]i[ibl][ib]?d)?", "".join(token.lastgroup for token in tokens)
        ):
            return {}
        if tokens:
            quads.setdefault(
                (*[token[token.lastgroup] for token in tokens[:-1]], None)[:4], line_no
            )
    return quads


def parse_quads_with_spark(spark, text: str) -> list[tuple]:
    return rows(
        changes.numbered_quads(records(spark, make_change_record(1, payload=text))),
        "line_no",
        "s",
        "p",
        "o",
        "g",
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("<s> <p> <o> <g> .", [(1, "<s>", "<p>", "<o>", "<g>")]),
        ("_:a<p>_:b.", [(1, "_:a", "<p>", "_:b", None)]),
        (
            '\t<s> <p> "a . # <g> ."@en-GB _:g . # note\r',
            [(1, "<s>", "<p>", '"a . # <g> ."@en-GB', "_:g")],
        ),
        (
            '<é> <p> "\\"ヌ\u2028"^^<t><ü>.',
            [(1, "<é>", "<p>", '"\\"ヌ\u2028"^^<t>', "<ü>")],
        ),
        (
            "# one\r\n\n<s> <p> <o> .\n<s>  <p>  <o>.\n",
            [(3, "<s>", "<p>", "<o>", None)],
        ),
        ("<s> <p> <o> <g> .\n<s> <p> <o> <g", []),
    ],
)
def test_terms_are_preserved_verbatim(spark, text, expected):
    assert parse_quads_with_spark(spark, text) == expected


def test_texts_without_statements_are_well_formed(spark):
    assert evaluate_column_function(
        spark, nquads.is_well_formed, ["", "\n", " \t\r\n# x", "\r", None]
    ) == [True] * 4 + [None]


def test_parser_matches_reference_tokenizer_on_fuzzed_input(spark):
    rng = random.Random(7)
    valid_text = '<s:é> <p> "a\\n \\u00e9"@en-x <g> .\n_:a <p> _:b _:c . # c\r\n<s> <\\U0001F600> "1"^^<t> .\n'
    texts = []
    for _ in range(4000):
        text = valid_text[: rng.choice([35, len(valid_text)])]
        for _ in range(rng.randint(1, 2)):
            position, inserted = rng.randrange(len(text)), rng.choice(
                ["", *' \t\r\n<>"\\_:.#@^-a\x00\x7f\x85']
            )
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        texts.append(text)
    quads_df = changes.numbered_quads(
        records(
            spark,
            *[make_change_record(seq, payload=text) for seq, text in enumerate(texts)],
        )
    )
    expected = [
        (seq, line_no, *quad)
        for seq, text in enumerate(texts)
        for quad, line_no in parse_quads_with_tokenizer(text).items()
    ]
    assert len(expected) > 500
    assert rows(quads_df.drop("resource_key")) == expected


def test_long_literals_and_payloads_are_not_truncated(spark):
    literal = '"' + "ab\\n\\u00e9 " * 200_000 + '"'
    assert parse_quads_with_spark(spark, f"<s>  <p> {literal}.") == [
        (1, "<s>", "<p>", literal, None)
    ]
    long_payload_df = records(
        spark,
        make_change_record(
            1,
            payload="".join(f"<s> <p> <o{number}> .\r\n" for number in range(100_000)),
        ),
    )
    assert changes.numbered_quads(long_payload_df).agg(
        F.count("*"), F.max("line_no")
    ).first()[:] == (100_000, 100_000)


def test_lines_are_validated_independently(spark):
    assert evaluate_column_function(
        spark, nquads.line_checks, ["<s> <p> <o> .\nbad\n\n<s>"]
    ) == [[True, False, True, False]]
