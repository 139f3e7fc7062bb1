"""What each plan must return, stated a second time in plain DuckDB SQL so that tests can compare the two.

`<plan>.sql` reads the input tables as views of their own names, and the shared definitions in `common/` by theirs.
"""

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)

# The N-Quads terms as patterns for SQL strings, written without regard to those that the library uses.
_UNICODE_ESCAPE_PATTERN = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_IRI_PATTERN = rf'<(?:[^\x00-\x20<>"{{}}|^`\\]|{_UNICODE_ESCAPE_PATTERN})*>'
_TERM_PATTERNS = {
    "{iri}": _IRI_PATTERN,
    "{blank}": "_:[A-Za-z0-9_-]+",
    "{literal}": rf'"(?:[^"\\\r\n]|\\[tbnrf"\x27\\]|{_UNICODE_ESCAPE_PATTERN})*"(?:\^\^{_IRI_PATTERN}|@[A-Za-z]+(?:-[A-Za-z0-9]+)*)?',
}


def list_sql_plans() -> list[str]:
    """The names of the plans that have a statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FILES.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(plan: str) -> str:
    """A plan's statement, ready to run."""
    return prepend_definitions((_SQL_FILES / f"{plan}.sql").read_text("utf-8"))


def prepend_definitions(query: str) -> str:
    """The query, preceded by the shared definitions that it needs."""
    shared = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (_SQL_FILES / "common").iterdir()
    }
    needed: dict[str, str] = {}

    def include(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if name in shared and name not in needed:
                include(shared[name])
                needed[name] = f"{name} AS (\n{shared[name]})"

    include(query)
    definitions = ",\n".join(needed.values())
    whole = f"WITH {definitions}\nSELECT * FROM (\n{query})" if needed else query
    return re.sub(
        r"\{[a-z]+\}", lambda placeholder: _TERM_PATTERNS[placeholder[0]], whole
    )
