"""Efficient aggregation on long string keys.

Spark falls back to sort-based aggregation for non-numeric aggregates, and keys and IRIs share long prefixes. Using a
hash as the first grouping key reduces nearly every comparison to one integer comparison. The original keys are still
part of the grouping, so hash collisions do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SORT_KEY = "sort_key"


def with_sort_key(df: DataFrame, *columns: str) -> DataFrame:
    """Add a `sort_key` column containing a hash of `columns`."""
    return df.withColumn(SORT_KEY, F.xxhash64(*columns))


def aggregate_by(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    telling: Sequence[str] | None = None
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*aggregates)` using a hash as the leading sort key.

    `telling` lists the keys selective enough to be worth hashing and defaults to all keys.
    """
    return (
        with_sort_key(df, *telling or keys)
        .groupBy(SORT_KEY, *keys)
        .agg(*aggregates)
        .drop(SORT_KEY)
    )
