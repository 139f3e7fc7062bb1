"""Helpers for building test rows and DataFrames."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadflow import schemas
from quadflow import vocabulary as vocab
from quadflow.settings import Settings

VOCABULARY = vocab.Vocabulary()
PROPERTIES = {
    "store.partitions.books.data": "/data/books",
    "store.partitions.books.baseUrl": "https://books.example/",
    "store.aggregateSeconds": "4",
}
SETTINGS = Settings.from_properties(PROPERTIES)
NO_DEBOUNCE_SETTINGS = Settings.from_properties(
    PROPERTIES | {"store.aggregateSeconds": "0"}
)
SHELF_KEY = "store:books/shelf"
DESK_KEY = "store:books/desk"
BASE_TIME = datetime(2024, 3, 1)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def frame(spark: SparkSession, ddl: str, data: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in data], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate_column_function(
    spark: SparkSession, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    result: Column = column_fn(F.col("value"))
    input_df = frame(spark, f"position int, value {data_type}", list(enumerate(values)))
    return [
        row[1]
        for row in sorted(
            input_df.select("position", result).collect(), key=lambda row: row[0]
        )
    ]


def make_containment_quad(
    key: str, child: str, graph: str = VOCABULARY.containment_graph
) -> str:
    return f"<{key}> {VOCABULARY.contains} <{child}> {graph} ."


def make_change_record(
    seq,
    key=SHELF_KEY,
    child="c",
    ts=0.0,
    arrival=None,
    topic=vocab.CONTAINMENT_ADD,
    **payload,
) -> tuple:
    """Build a change record with one containment quad, unless `payload` is given. `arrival` defaults to `ts`."""
    text = payload.get(
        "payload", make_containment_quad(key, child, VOCABULARY.graph_of(topic))
    )
    return (
        seq,
        topic,
        timestamp_at(ts),
        timestamp_at(ts if arrival is None else arrival),
        key,
        text,
    )


def records(spark: SparkSession, *changes: tuple) -> DataFrame:
    return frame(spark, schemas.CHANGE_RECORD_SCHEMA, list(changes))


def make_entry(
    seq,
    key=SHELF_KEY,
    ts=0.0,
    op="A",
    p=VOCABULARY.type,
    o="<model>",
    g=VOCABULARY.server_graph,
    s=None,
) -> tuple:
    """Build a log entry. The default entry creates the resource."""
    return seq, key, timestamp_at(ts), op, s or f"<{key}>", p, o, g


def make_child_entry(seq, parent, child, ts=0.0, op="A") -> tuple:
    return make_entry(
        seq,
        parent,
        ts,
        op,
        VOCABULARY.contains,
        f"<{child}>",
        VOCABULARY.containment_graph,
    )


def log(spark: SparkSession, *entries: tuple) -> DataFrame:
    return frame(spark, schemas.ENTRY_SCHEMA, list(entries))
