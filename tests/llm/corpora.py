"""Small test corpora. All text is synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadflow.sources.scratch import materialize
from tests.builders import frame

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "row row_key result key size rank bucket count position lines digest node label parts counts a.b".split()


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta re mi so lu ka ne pi do vu"
) -> str:
    """Generate random words of two to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering null, empty and very long texts, a duplicate row, an ID with two texts, and null IDs."""
    rng = random.Random(0)
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\n"),
        (904, "12 + 34 = 46 🙂"),
        (905, generate_text(rng, 30_000)),
        (906, "x" * 100_000),
        (907, "the same row twice"),
        (907, "the same row twice"),
        (908, "one text of this id"),
        (908, "quite another text under it"),
        (None, "a row without an id"),
        (None, None),
    ]


def documents(spark: SparkSession, data: list[tuple]) -> DataFrame:
    return frame(spark, DOCUMENT_SCHEMA, data)


def make_incompressible_documents(
    spark: SparkSession, count: int, chars: int, footer: str, footer_every: int
) -> DataFrame:
    """Build documents of one random, incompressible line. One in every `footer_every` has `footer` as a second line."""
    rng = random.Random(0)
    texts = [
        rng.randbytes(chars // 2).hex() + f"\n{footer}" * (doc_id % footer_every == 0)
        for doc_id in range(count)
    ]
    return materialize(documents(spark, list(enumerate(texts))))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add string columns that could collide with an operator's internal columns. Each column's value is its name."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]],
    )


def assert_preserves_conflicting_columns(result_df: DataFrame) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert (
        list(result_df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]).first())
        == CONFLICTING_COLUMNS
    )


def run_reference_query(tables_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables and return the sorted rows."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'"
        )
    return sorted(connection.sql(query).fetchall())
