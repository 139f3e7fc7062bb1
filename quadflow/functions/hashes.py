"""Hash expressions used as compact fingerprints of long values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LANES = 4
_LANE_DIGITS = 8


def bucket_hash(*columns: str) -> Column:
    """Return the 64-bit hash used as the sort key of stored tables."""
    return F.xxhash64(*columns)


def sha256_hex(*columns: Column | str) -> Column:
    """Return a hex SHA-256 digest. Values are length-prefixed (-1 for null) to keep their concatenation unambiguous."""
    strings = [
        (F.col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    ]
    parts = [
        part
        for text in strings
        for part in (F.coalesce(F.octet_length(text), F.lit(-1)), text)
    ]
    return F.sha2(F.concat_ws(" ", *parts), 256)


def identity_digest(*columns: Column | str) -> Column:
    """Return a 32-byte digest of the values, to avoid storing their full text in state."""
    return F.unhex(sha256_hex(*columns))


def multiset_hash(digest: Column) -> Column:
    """Aggregate hex digests into an order-independent hash."""
    offsets = range(1, _LANES * _LANE_DIGITS, _LANE_DIGITS)
    lanes = [
        F.conv(F.substring(digest, offset, _LANE_DIGITS), 16, 10).cast("long")
        for offset in offsets
    ]
    # Center each lane on zero so its sum stays well within the range of a long.
    return sha256_hex(*[F.sum(lane - 16**_LANE_DIGITS // 2) for lane in lanes])
