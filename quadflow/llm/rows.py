"""Helpers for joining results back to their source rows, regardless of the other columns in the input."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.llm.bloom import BloomFilter
from quadflow.operators.lookup import Lookup

ROW_KEY = "row_key"


def row_key() -> Column:
    """Build a join key that works even if `doc_id` is null or duplicated. Rows with the same id and text share it."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(ROW_KEY)


def wrap_rows(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with `extra_cols`."""
    return rows.select(F.struct("*").alias("row"), *extra_cols)


def unwrap_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the `row` struct and add `result_cols`, replacing any existing columns with the same names."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns
            | {name.lower(): result.alias(name) for name, result in result_cols.items()}
        ).values()
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    wrapped = wrap_rows(rows, struct_col.alias("result"))
    return unwrap_rows(
        wrapped,
        **{
            name: F.col("result")[name]
            for name in wrapped.schema["result"].dataType.names
        }
    )


def left_join_by_row_key(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Wrap the documents with `wrap_rows` and left join them to a materialized table with one row per `row_key`.

    Only documents that a Bloom filter reports as possible matches are shuffled, and only built-in functions are used.
    """
    lookup = Lookup(lookup_df, ROW_KEY, lookup_df.count(), is_small=False)
    candidates, unmatched = lookup.screen(wrap_rows(documents, row_key()))
    # Force a sort-merge join: the lookup table grows with the corpus, and its broadcast size is many times the file
    # size that Spark uses as an estimate.
    return candidates.join(lookup_df.hint("merge"), ROW_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def might_contain_row_key(lookup_df: DataFrame) -> Column:
    """Build a Bloom filter predicate that matches every `row_key` in a materialized table, with few false positives."""
    hashes = lookup_df.select(F.xxhash64(ROW_KEY).alias("hash"))
    return BloomFilter.of(hashes, "hash", hashes.count()).may_hold(F.xxhash64(ROW_KEY))


def filter_candidates(
    documents: DataFrame,
    lookup_df: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `filter_fn` to the documents whose `row_key` may be in the materialized `lookup_df`.

    `filter_fn` receives rows wrapped by `wrap_rows`. All other documents pass through without a shuffle.
    """
    rows = wrap_rows(documents, row_key())
    is_candidate = might_contain_row_key(lookup_df)
    return unwrap_rows(
        rows.filter(~is_candidate).unionByName(filter_fn(rows.filter(is_candidate)))
    )
