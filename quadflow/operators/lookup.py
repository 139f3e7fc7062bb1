"""Filter a large table to the rows whose keys appear in a batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadflow.functions.hashes import bucket_hash
from quadflow.operators.skew import skew_join
from quadflow.sources.scratch import materialize, materialize_measured

BROADCAST_BYTES_SETTING = "spark.quadflow.lookupBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
# Spark pushes a longer IN list down to Parquet as a single range, which defeats page skipping.
_MAX_PUSHDOWN_VALUES = 10
# The Bloom filter is a table of indexed 64-bit words. Each key sets a few bits in one word.
_WORD_BYTES = 16
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 3
_MAX_KEYS_PER_WORD = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized batch, its row count, and whether its `key` column is small enough to broadcast."""

    rows: DataFrame
    key: str
    count: int
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, key: str, spark: SparkSession | None = None) -> "Lookup":
        """Materialize `df` and measure the size of its keys in the same pass."""
        key_bytes = F.sum(F.octet_length(key) + _ROW_OVERHEAD_BYTES)
        materialized, metrics = materialize_measured(
            df, spark, size=key_bytes, total=F.count("*")
        )
        return cls(
            materialized,
            key,
            metrics.total,
            fits_broadcast(materialized.sparkSession, metrics.size or 0),
        )

    @cached_property
    def buckets(self) -> list[int]:
        """The sorted bucket hashes of the keys. These are collected to the driver, so check `count` first."""
        return sorted(self.rows.agg(F.collect_set(bucket_hash(self.key))).first()[0])

    def restrict(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` that match a lookup key.

        A small key set is broadcast to avoid shuffling the table. For a larger one, a Bloom filter is broadcast along
        with the table's false-positive keys. If those are also too large, fall back to a join that salts the table's
        hot keys. The result is exact in every case.
        """
        return self._matched(table, keep=True)

    def exclude(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` that match no lookup key, the complement of `restrict`."""
        return self._matched(table, keep=False)

    def screen(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `table` into possible matches and definite non-matches using the Bloom filter, without a shuffle.

        The false-positive rate grows as the filter fills up. There are no false negatives.
        """
        if not self._word_count:
            return table, table.limit(0)
        probed, may_match = self._probe(table)
        return probed.filter(may_match).drop(*self._words.columns), probed.filter(
            ~may_match
        ).drop(*self._words.columns)

    def _matched(self, table: DataFrame, keep: bool) -> DataFrame:
        keys = self.rows.select(self.key)
        how = "left_semi" if keep else "left_anti"
        if self.is_small:
            return table.join(F.broadcast(keys), self.key, how)
        if 0 < self.count <= self._word_count * _MAX_KEYS_PER_WORD:
            probed, may_match = self._probe(table)
            candidates = probed.filter(may_match).select(self.key).distinct()
            false_positives = Lookup.of(
                candidates.join(keys, self.key, "left_anti"), self.key
            )
            if false_positives.is_small:
                flagged = probed.join(
                    F.broadcast(
                        false_positives.rows.withColumn("is_stray", F.lit(True))
                    ),
                    self.key,
                    "left",
                )
                is_match = may_match & F.col("is_stray").isNull()
                return flagged.filter(is_match == keep).drop(
                    "bloom_word", "bloom_bits", "is_stray"
                )
        return skew_join(table, keys.distinct(), self.key, how=how)

    def _probe(self, table: DataFrame) -> tuple[DataFrame, Column]:
        """Join each row to its Bloom filter word, and return the result with a predicate for possible matches."""
        word_index, bitmask = self._place()
        probed = table.join(
            F.broadcast(self._words), word_index == F.col("bloom_word"), "left"
        )
        return probed, F.col(self.key).isNotNull() & F.col("bloom_bits").bitwiseAND(
            bitmask
        ).eqNullSafe(bitmask)

    @cached_property
    def _word_count(self) -> int:
        return min(
            self.count // _KEYS_PER_WORD + 1,
            _get_broadcast_threshold(self.rows.sparkSession) // _WORD_BYTES,
        )

    @cached_property
    def _words(self) -> DataFrame:
        word_index, bitmask = self._place()
        return materialize(
            self.rows.groupBy(word_index.alias("bloom_word")).agg(
                F.bit_or(bitmask).alias("bloom_bits")
            )
        )

    def _place(self) -> tuple[Column, Column]:
        """Return a key's word index in the Bloom filter and its bitmask within that word."""
        hash_expr = f"xxhash64({self.key})"
        bit_exprs = [
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * index}) & 63))"
            for index in range(_BITS_PER_KEY)
        ]
        word_index = (
            F.shiftrightunsigned(F.expr(hash_expr), 6 * _BITS_PER_KEY)
            % self._word_count
        )
        return word_index, F.expr(" | ".join(bit_exprs))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within `spark.quadflow.lookupBroadcastBytes`."""
    return size_bytes <= _get_broadcast_threshold(spark)


def build_bucket_filter(buckets: Sequence[int]) -> str:
    """Build a SQL predicate on `bucket` that Parquet can check value by value against its page index."""
    if len(buckets) <= _MAX_PUSHDOWN_VALUES:
        return f"bucket IN ({', '.join(f'{bucket}L' for bucket in buckets)})"
    midpoint = len(buckets) // 2
    return f"({build_bucket_filter(buckets[:midpoint])} OR {build_bucket_filter(buckets[midpoint:])})"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
