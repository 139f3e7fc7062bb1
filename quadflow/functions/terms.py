"""Expressions that classify N-Quads terms, extract their lexical forms and validate literal datatypes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadflow.functions import nquads
from quadflow.functions.times import CLOCK_PATTERN, DATE_PATTERN
from quadflow.vocabulary import names

_ZONE = "(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?"

# The XML Schema datatypes to validate, mapped to the regex their lexical form must match.
LEXICAL_FORMS = {
    "integer": "[+-]?[0-9]++",
    "decimal": r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)",
    "boolean": "true|false|1|0",
    "date": f"{DATE_PATTERN}{_ZONE}",
    "dateTime": rf"{DATE_PATTERN}T{CLOCK_PATTERN}(?:\.[0-9]++)?{_ZONE}",
}
_CALENDAR_TYPES = ("date", "dateTime")


def is_iri(value: Column) -> Column:
    """Check whether the term is enclosed in angle brackets."""
    return value.startswith("<") & value.endswith(">")


def is_blank(value: Column) -> Column:
    """Check whether the term is a blank node."""
    return value.startswith("_:")


def is_literal(value: Column) -> Column:
    """Check whether the term is a literal."""
    return value.startswith('"')


def strip_brackets(iri: Column) -> Column:
    """Remove the angle brackets around an IRI."""
    return F.substr(iri, F.lit(2), F.length(iri) - 2)


def kind_of(value: Column) -> Column:
    """Classify the value as `iri`, `blank` or `literal`, or as `invalid` if it is not exactly one term."""
    return (
        F.when(value.rlike(rf"\A{nquads.IRI}\z"), "iri")
        .when(value.rlike(rf"\A{nquads.LITERAL}\z"), "literal")
        .when(value.rlike(rf"\A{nquads.BLANK_NODE}\z"), "blank")
        .otherwise("invalid")
    )


def extract_quoted_text(literal: Column) -> Column:
    """Extract the text between a literal's quotes without decoding escapes."""
    return F.substr(
        literal,
        F.lit(2),
        F.length(literal) - F.length(_extract_literal_suffix(literal)) - 2,
    )


def extract_language_tag(literal: Column) -> Column:
    """Extract a literal's language tag in lowercase, or null if it has none."""
    suffix = _extract_literal_suffix(literal)
    return F.when(
        suffix.rlike(rf"\A@{nquads.LANGUAGE_TAG}\z"),
        F.lower(F.substr(suffix, F.lit(2))),
    )


def extract_datatype(literal: Column) -> Column:
    """Extract a literal's explicit datatype without brackets, or null if it has none."""
    suffix = _extract_literal_suffix(literal)
    return F.when(suffix.startswith("^^"), strip_brackets(F.substr(suffix, F.lit(3))))


def extract_lexical_form(value: Column, kind: Column) -> Column:
    """Strip a term's brackets, blank node prefix or quotes according to `kind`, and decode its escapes."""
    escaped = (
        F.when(kind == "iri", strip_brackets(value))
        .when(kind == "literal", extract_quoted_text(value))
        .when(kind == "blank", F.substr(value, F.lit(3)))
    )
    return unescape(escaped)


def unescape(text: Column) -> Column:
    """Decode N-Quads escapes in one left-to-right pass. Invalid Unicode scalar values become U+FFFD."""
    tokens = F.regexp_extract_all(
        text, F.lit(rf"[^\\]++|{nquads.UNICODE_ESCAPE}|\\[^uU]?"), 0
    )
    return F.when(
        text.contains("\\"), F.array_join(F.transform(tokens, _decode_piece), "")
    ).otherwise(text)


def normalize_term(value: Column) -> Column:
    """Normalize a term by decoding escapes, lowercasing its language tag and dropping an explicit `xsd:string`."""
    datatype = F.nullif(
        unescape(extract_datatype(value)), F.lit(names().xsd + "string")
    )
    suffix = F.coalesce(
        F.concat(F.lit("@"), extract_language_tag(value)),
        F.concat(F.lit("^^"), datatype),
        F.lit(""),
    )
    literal = F.concat(
        F.lit('"'), unescape(extract_quoted_text(value)), F.lit('"'), suffix
    )
    return F.when(is_literal(value), literal).otherwise(unescape(value))


def violated_datatype(value: Column) -> Column:
    """Return the name of a literal's declared datatype if it fails validation against `LEXICAL_FORMS`, else null."""
    text = extract_quoted_text(value)
    violations = []
    for name, pattern in LEXICAL_FORMS.items():
        is_valid = text.rlike(rf"\A(?:{pattern})\z")
        if name in _CALENDAR_TYPES:
            is_valid &= (
                F.substring(text, 1, len("yyyy-MM-dd")).try_cast("date").isNotNull()
            )
        violations.append(
            F.when(value.endswith('"^^' + names().term("xsd", name)) & ~is_valid, name)
        )
    return F.when(is_literal(value), F.coalesce(*violations))


def _extract_literal_suffix(literal: Column) -> Column:
    """Extract the text after the closing quote. Language tags and IRIs cannot contain quotes."""
    return F.substring_index(literal, '"', -1)


def _decode_piece(piece: Column) -> Column:
    hex_digits = F.lpad(F.substr(piece, F.lit(3)), 8, "0")
    code_point = F.conv(hex_digits, 16, 10).cast("long")
    # Prepend a byte order mark so the decoder does not mistake an escaped U+FEFF for one.
    decoded = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), hex_digits)), "UTF-32")
    character = F.when(
        code_point.between(0xD800, 0xDFFF) | (code_point > 0x10FFFF), "\ufffd"
    ).otherwise(decoded)
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(F.length(piece) > 2, character)
        .otherwise(F.translate(F.substr(piece, F.lit(2)), "tbnrf", "\t\b\n\r\f"))
    )
