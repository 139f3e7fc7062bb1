"""Limit the size of input splits and shuffle partitions.

N-Quads text expands more than tenfold on read, so Spark's default 128 MB split makes a task sort or aggregate
gigabytes. With small splits, more input means more tasks instead of larger ones.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SPLIT_BYTES_SETTING = "spark.quadflow.splitBytes"
DEFAULT_SPLIT_BYTES = 16 * 1024 * 1024
_SPARK_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_LOCK = Lock()
_ACTIVE_SCOPE_COUNTS: Counter[SparkSession] = Counter()
_SAVED_SETTINGS: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the file split size and the advisory shuffle partition size at `spark.quadflow.splitBytes` for this block.

    Reentrant and thread-safe. The session's original settings are restored when the last active block exits.
    """
    with _LOCK:
        if not _ACTIVE_SCOPE_COUNTS[spark]:
            max_bytes = int(
                spark.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES))
            )
            _SAVED_SETTINGS[spark] = {
                name: spark.conf.get(name, None) for name in _SPARK_SETTINGS
            }
            for name in _SPARK_SETTINGS:
                spark.conf.set(
                    name, min(max_bytes, _parse_byte_size(spark.conf.get(name)))
                )
        _ACTIVE_SCOPE_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _ACTIVE_SCOPE_COUNTS[spark] -= 1
            if not _ACTIVE_SCOPE_COUNTS[spark]:
                del _ACTIVE_SCOPE_COUNTS[spark]
                for name, value in _SAVED_SETTINGS.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as `4096`, `64k` or `128MB`, to bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) * 1024 ** ("kmgtp".index(size[-1]) + 1)
    )
