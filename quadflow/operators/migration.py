"""Migrate log entries and change records between vocabularies. The lexical form of literals is never changed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.functions import nquads, terms
from quadflow.schemas import QUAD_COLUMNS
from quadflow.vocabulary import NAMESPACES, Vocabulary

# Tokenizes well-formed N-Quads into the quoted parts of literals, IRIs, comments and the text between them.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|<[^>]*+>|#[^\n]*+|[^"<#]++'


def migrate_entries(entries: DataFrame, old: Vocabulary, new: Vocabulary) -> DataFrame:
    """Rewrite each entry's key to the new scheme, and its IRIs and datatypes to the new namespaces and scheme."""

    def migrate_term(term: Column) -> Column:
        datatype = F.regexp_extract(term, r'"\^\^(<[^"]*+)\z', 1)
        literal = F.concat(
            F.left(term, F.length(term) - F.length(datatype)),
            _migrate_iri(datatype, old, new),
        )
        return F.when(terms.is_literal(term), literal).otherwise(
            _migrate_iri(term, old, new)
        )

    return entries.withColumns(
        {term: migrate_term(F.col(term)) for term in QUAD_COLUMNS}
        | _migrate_key(old, new)
    )


def migrate_records(records: DataFrame, old: Vocabulary, new: Vocabulary) -> DataFrame:
    """Migrate each record's key and payload. Malformed payloads are left unchanged."""
    payload = F.col("payload")
    tokens = F.transform(
        F.regexp_extract_all(payload, F.lit(_TOKEN_PATTERN), 0),
        lambda token: _migrate_iri(token, old, new),
    )
    migrated_payload = F.when(
        nquads.is_well_formed(payload), F.array_join(tokens, "")
    ).otherwise(payload)
    return records.withColumns({"payload": migrated_payload} | _migrate_key(old, new))


def _migrate_key(old: Vocabulary, new: Vocabulary) -> dict[str, Column]:
    return {
        "resource_key": _replace_prefix(
            F.col("resource_key"), {old.key_prefix: new.key_prefix}
        )
    }


def _migrate_iri(text: Column, old: Vocabulary, new: Vocabulary) -> Column:
    prefix_map = {
        f"<{getattr(old, name)}": f"<{getattr(new, name)}"
        for name in (*NAMESPACES, "key_prefix")
    }
    return _replace_prefix(text, prefix_map)


def _replace_prefix(text: Column, prefix_map: dict[str, str]) -> Column:
    """Replace the longest matching prefix of `text` with its value in `prefix_map`."""
    replacements = [
        F.when(
            text.startswith(prefix),
            F.concat(F.lit(prefix_map[prefix]), F.substr(text, F.lit(len(prefix) + 1))),
        )
        for prefix in sorted(prefix_map, key=len, reverse=True)
    ]
    return F.coalesce(*replacements, text)
