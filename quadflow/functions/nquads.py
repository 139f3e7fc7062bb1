"""Column expressions for parsing, validating and formatting N-Quads.

Text is first normalized to *canonical lines*: `s p o g .` with single spaces, where `g` is empty if the statement has
no graph. Only the object can contain spaces, so quads can be compared as strings, the graph is a suffix, and terms can
be extracted by position. Most payloads are already canonical and need only a single regex pass.

Every repetition in the patterns is possessive or atomic, so matching runs in linear time without growing the stack,
regardless of literal or payload length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An explicit character list compiles to a single bit set in the JVM, which is faster than a negated class.
_IRI_ASCII = re.escape(
    "".join(c for c in map(chr, range(0x21, 0x7F)) if c not in '<>"{}|^`\\')
)
_IRI_RUN = f"(?>[{_IRI_ASCII}]*)"

UNICODE_ESCAPE = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
LANGUAGE_TAG = "[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
IRI = rf"<{_IRI_RUN}(?:(?:[^\x00-\x7e]|{UNICODE_ESCAPE}){_IRI_RUN})*+>"
BLANK_NODE = "_:[A-Za-z0-9_-]++"
LITERAL = rf""""(?:[^"\\\r\n]++|\\[tbnrf"'\\]|{UNICODE_ESCAPE})*+"(?:\^\^{IRI}|@{LANGUAGE_TAG})?+"""

_OPTIONAL_WHITESPACE = r"[ \t]*+"
_NODE = f"{IRI}|{BLANK_NODE}"
_TRIPLE = f"({_NODE}){_OPTIONAL_WHITESPACE}({IRI}){_OPTIONAL_WHITESPACE}({_NODE}|{LITERAL}){_OPTIONAL_WHITESPACE}"
_COMMENT = r"(?:#[^\n]*+)?"
LINE_END = r"\r?(?:\n|\z)"
QUAD_LINE = rf"{_OPTIONAL_WHITESPACE}{_TRIPLE}({_NODE}){_OPTIONAL_WHITESPACE}\.{_OPTIONAL_WHITESPACE}{_COMMENT}{LINE_END}"
_ANY_LINE = rf"{_OPTIONAL_WHITESPACE}(?:{_TRIPLE}({_NODE})?{_OPTIONAL_WHITESPACE}\.{_OPTIONAL_WHITESPACE})?{_COMMENT}{LINE_END}"

_WELL_FORMED = rf"\A(?:{_ANY_LINE})*+\z"
_CANONICAL = rf"\A(?:(?:{_NODE}) {IRI} (?:{_NODE}|{LITERAL}) {IRI} \.(?:\n|\z))*+\z"
_CANONICAL_TEMPLATE = "$1 $2 $3 $4 ."
_SKIPPED_LINES = ("", "    .")


def is_well_formed(text: Column) -> Column:
    """Check whether every line is a statement, blank or a comment. Returns null for null text."""
    return text.rlike(_WELL_FORMED)


def is_canonical(text: Column) -> Column:
    """Check whether the text contains only canonical lines, which implies it is well-formed."""
    return text.rlike(_CANONICAL)


def canonical_lines(text: Column, canonical: Column | None = None) -> Column:
    """Split text into an array of canonical lines, or null if it is malformed. See `is_statement` for skipped lines.

    Pass a precomputed `is_canonical` result as `canonical` to avoid evaluating it again.
    """
    normalized = F.regexp_replace(
        text, rf"\G(?!\z){_ANY_LINE}", _CANONICAL_TEMPLATE + "\n"
    )
    already_canonical = is_canonical(text) if canonical is None else canonical
    return F.split(
        F.when(already_canonical, text).when(is_well_formed(text), normalized), "\n"
    )


def canonical_line(statement: Column) -> Column:
    """Canonicalize a single line, which must be a statement with a graph."""
    return F.regexp_replace(statement, rf"\A{QUAD_LINE}", _CANONICAL_TEMPLATE)


def is_statement(line: Column) -> Column:
    """Check whether an element of `canonical_lines` is a statement rather than a blank or comment line."""
    return ~line.isin(*_SKIPPED_LINES)


def parse_statements(text: Column, canonical: Column | None = None) -> Column:
    """Return the distinct statements as canonical lines, or null if the text is malformed."""
    return F.array_except(
        canonical_lines(text, canonical), F.array(*map(F.lit, _SKIPPED_LINES))
    )


def line_checks(text: Column) -> Column:
    """Return one boolean per line indicating whether it is a statement, blank or a comment."""
    return F.transform(F.split(text, "\n"), lambda line: line.rlike(rf"\A{_ANY_LINE}"))


def in_graph(line: Column, graph: Column) -> Column:
    """Check whether a canonical line belongs to the graph."""
    return line.endswith(F.concat(F.lit(" "), graph, F.lit(" .")))


def extract_subject(line: Column) -> Column:
    """Extract the subject of a canonical line."""
    return F.substring_index(line, " ", 1)


def extract_predicate(line: Column) -> Column:
    """Extract the predicate of a canonical line."""
    return F.substring_index(F.substring_index(line, " ", 2), " ", -1)


def extract_object(line: Column) -> Column:
    """Extract the object of a canonical line, slicing by byte offset to avoid counting characters."""
    prefix_len = F.octet_length(F.substring_index(line, " ", 2))
    suffix_len = F.octet_length(F.substring_index(line, " ", -2))
    return F.substring(
        line.cast("binary"),
        prefix_len + 2,
        F.octet_length(line) - prefix_len - suffix_len - 2,
    ).cast("string")


def graph_of(line: Column) -> Column:
    """Extract the graph of a canonical line, or null if it has none."""
    return F.nullif(
        F.substring_index(F.substring_index(line, " ", -2), " ", 1), F.lit("")
    )


def triple_columns(line: Column) -> list[Column]:
    """Split a canonical line into the columns `s`, `p` and `o`."""
    return [
        extract_subject(line).alias("s"),
        extract_predicate(line).alias("p"),
        extract_object(line).alias("o"),
    ]


def quad_columns(line: Column) -> list[Column]:
    """Split a canonical line into the columns `s`, `p`, `o` and `g`."""
    return [*triple_columns(line), graph_of(line).alias("g")]


def format_statement(*terms: Column | str) -> Column:
    """Format the terms as an N-Quads line without a trailing newline. A null graph is omitted."""
    return F.concat_ws(" ", *terms, F.lit("."))
