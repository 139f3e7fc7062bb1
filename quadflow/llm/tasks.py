"""An Arrow UDF wrapper for running NumPy code on text in Spark tasks, a few megabytes at a time."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quadflow.llm import ragged
from quadflow.sources.shipping import ship_package

SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    make_batch_fn: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    text_col: Column | str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a batch function to a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD.

    Each task calls `make_batch_fn` once, then passes the texts and `extra_cols` to the returned function as Arrow
    arrays. Texts are never split: each call receives about `slice_bytes` of text, or one longer text, so memory use is
    independent of partition size. If the session has no Arrow batch byte limit, this sets one of a few slices.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused across tasks. Sharing one allocator between Arrow and NumPy lets a task free all its memory.
        pa.set_memory_pool(pa.system_memory_pool())
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch.flatten()
            for start, end in ragged.slices(
                pc.binary_length(columns[0]).to_numpy(), slice_bytes
            ):
                yield batch_fn(*[column[start:end] for column in columns])
        del batch_fn
        pa.default_memory_pool().release_unused()

    ship_package(spark := SparkSession.active())
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))
    arguments = [F.make_valid_utf8(F.coalesce(text_col, F.lit(""))), *extra_cols]
    input_struct = F.struct(
        *[
            argument.alias(f"argument_{index}")
            for index, argument in enumerate(arguments)
        ]
    )
    # The UDF is deterministic. Marking it otherwise only stops the optimiser from duplicating it in downstream filters.
    return F.arrow_udf(evaluate, return_type).asNondeterministic()(input_struct)
