"""Cardinality estimates from HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count, independent of row order, duplicates and partitioning.

    The estimate of an unmerged sketch depends on update order. Merging the sketch with itself removes that dependency.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
