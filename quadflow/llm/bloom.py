"""A Bloom filter, built with Spark and probed with NumPy, for pruning non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadflow.sources.shipping import ship_package

# 32 MiB. With more hashes than words the false positive rate rises, but there are never false negatives.
MAX_WORDS = 2**22
# The low bits of a hash select a 64-bit word, and the six bits at each of these shifts select a bit within it.
_SHIFTS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. The number of 64-bit `words` is a power of two."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, n_hashes: int) -> "BloomFilter":
        """Build a filter from a column of 64-bit hashes, sized for `n_hashes` entries."""
        n_words = min(MAX_WORDS, 2 << n_hashes.bit_length())
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({column}, {shift}) & 63))"
            for shift in _SHIFTS
        )
        by_word = df.groupBy(F.pmod(column, F.lit(n_words)).alias("word"))
        word_masks = by_word.agg(F.expr(f"bit_or({mask_expr}) AS bits")).toArrow()
        words = np.zeros(n_words, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        hashes = hashes.view(np.int64)
        indices = np.arange(len(hashes))
        words = self.words[hashes & (len(self.words) - 1)]
        for shift in _SHIFTS:
            hits = np.flatnonzero(words >> (hashes >> shift & 63) & 1)
            indices = indices[hits]
            words = words[hits]
            hashes = hashes[hits]
        return indices

    def may_hold(self, hashes: Column) -> Column:
        """Return a boolean column that is true where the filter might contain the hash."""
        ship_package(spark := SparkSession.active())
        broadcast_filter = spark.sparkContext.broadcast(self)

        def probe(values: pa.Array) -> pa.Array:
            return pa.array(
                np.bincount(
                    broadcast_filter.value.candidates(values.to_numpy()),
                    minlength=len(values),
                )
                > 0
            )

        return F.arrow_udf(probe, "boolean")(hashes)
