"""Shared training utilities for the classifiers: bounded stratified sampling, a holdout fold and an optimiser."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

MAX_LABELS = 500

_OVERSAMPLING = 3
_HASH_RANGE = 2**62


@dataclass(frozen=True)
class SampleLimits:
    """Maximum `rows` and `text_bytes` for a training sample, split evenly across labels."""

    rows: int = 2000
    text_bytes: int = 8 * 1024 * 1024

    def draw(self, labelled: DataFrame) -> list[Row]:
        """Collect a sample of distinct, untruncated rows with non-null `text` and `label`, in hash order.

        The sample depends only on row content. Raises ValueError if there are more than `MAX_LABELS` labels.
        """
        labelled = labelled.filter("label IS NOT NULL")
        label_counts = labelled.groupBy("label").count().take(MAX_LABELS + 1)
        if len(label_counts) > MAX_LABELS:
            raise ValueError(f"there are more than {MAX_LABELS} different labels")
        if not label_counts:
            return []
        rows_per_label = self.rows // len(label_counts)
        bytes_per_label = self.text_bytes // len(label_counts)

        # Pre-filter by hash to a small multiple of each label's quota, which bounds the window partitions below.
        target_rows = _OVERSAMPLING * rows_per_label
        fractions = F.create_map(
            *[
                F.lit(item)
                for label, count in label_counts
                for item in (label, target_rows / count)
            ]
        )
        sample_key = (
            F.pmod(F.xxhash64(*labelled.columns), F.lit(_HASH_RANGE)) / _HASH_RANGE
        )
        text_bytes = F.octet_length("text")
        candidates = labelled.filter(
            (sample_key < fractions[F.col("label")]) & (text_bytes <= bytes_per_label)
        ).distinct()

        running_window = (
            Window.partitionBy("label")
            .orderBy(sample_key)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        within_limits = (F.count("*").over(running_window) <= rows_per_label) & (
            F.sum(text_bytes).over(running_window) <= bytes_per_label
        )
        sampled = candidates.select(
            sample_key.alias("lottery"),
            F.struct("*").alias("row"),
            within_limits.alias("fits"),
        ).filter("fits")
        return [
            record.row
            for record in sorted(sampled.collect(), key=lambda record: record.lottery)
        ]


def is_held_out(n_folds: int = 4, holdout_fold: int = 2) -> Column:
    """Return whether a row's `doc_id` is in the holdout fold, which is reserved for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(holdout_fold)


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update parameters in place with Adam (Kingma and Ba, 2015), decaying `rate` to zero over the second half."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1.0, 2 * (steps - step + 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
