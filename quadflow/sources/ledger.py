"""Idempotency ledger that tracks a job's processed input rows separately from its target tables.

The log cannot be used for this: after a compaction, rename or purge, processed records would look new again.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadflow.functions.hashes import identity_digest
from quadflow.sources.scratch import materialize_measured, release
from quadflow.sources.tables import Table

_HASH_COLUMN = "ledger_mark"
_HASH_BYTES = 16
_DONE = "done"


class UnfinishedBatchError(RuntimeError):
    """Raised when the input is missing rows from a batch that an interrupted run partially applied."""


class Ledger:
    """Stores a hash of the `identity` columns of every processed row. No raw keys or text are stored."""

    def __init__(
        self, spark: SparkSession, path: str, name: str, identity: Sequence[str]
    ):
        self.table = Table(spark, path, f"{_HASH_COLUMN} binary")
        self.name = name
        self.identity = list(identity)

    def once(
        self, rows: DataFrame, apply_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call `apply_batch` with the unprocessed rows and a batch label that makes its writes idempotent.

        Rows are recorded before they are applied and confirmed afterwards. An unconfirmed batch is replayed with
        exactly its original rows before any others, so the input may grow between runs. Requires a `seq` column.
        """
        hashed_df = rows.withColumn(
            _HASH_COLUMN, F.substring(identity_digest(*self.identity), 1, _HASH_BYTES)
        )
        last_confirmed = self.table.labels().get(_DONE, 0)
        for batch_label in [
            label
            for label, number in self.table.labels(self.name).items()
            if number > last_confirmed
        ]:
            if (
                not self.table.read_batch(batch_label)
                .join(hashed_df, _HASH_COLUMN, "left_anti")
                .isEmpty()
            ):
                raise UnfinishedBatchError(
                    f"offer the input of the interrupted run {batch_label} again"
                )
            self._finish(
                self._entered(hashed_df, batch_label), batch_label, apply_batch
            )

        latest_commit = self.table.latest()
        batch_label = f"{self.name}-{latest_commit.number if latest_commit else 0}"
        if not latest_commit:
            self.table.add(hashed_df, batch_label)
            return self._finish(rows, batch_label, apply_batch)

        new_hashes = hashed_df.select(_HASH_COLUMN, "seq").join(
            self.table.read(), _HASH_COLUMN, "left_anti"
        )
        new_hashes, metrics = materialize_measured(
            new_hashes, low=F.min("seq"), high=F.max("seq"), total=F.count("*")
        )
        self.table.add(new_hashes, batch_label)
        release(new_hashes)
        # Shuffle full rows only if processed and new rows are interleaved, and then only within the new `seq` range.
        in_seq_range = (
            F.col("seq").between(metrics.low, metrics.high) | F.col("seq").isNull()
        )
        all_new = rows.filter(in_seq_range).count() == metrics.total
        new_df = (
            rows.filter(in_seq_range)
            if all_new
            else self._entered(hashed_df.filter(in_seq_range), batch_label)
        )
        self._finish(new_df, batch_label, apply_batch)

    def _entered(self, hashed_df: DataFrame, batch_label: str) -> DataFrame:
        return hashed_df.join(
            self.table.read_batch(batch_label), _HASH_COLUMN, "left_semi"
        ).drop(_HASH_COLUMN)

    def _finish(
        self,
        rows: DataFrame,
        batch_label: str,
        apply_batch: Callable[[DataFrame, str], None],
    ) -> None:
        if not self.table.read_batch(batch_label).isEmpty():
            apply_batch(rows, batch_label)
        self.table.mark(_DONE)
