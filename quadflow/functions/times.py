"""Arithmetic and formatting for `timestamp_ntz` values in UTC.

Spark's `unix_micros`, `date_trunc` and `date_format` interpret these values in the session time zone. The functions
here avoid that conversion, so their results do not depend on the session.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_TIME = rf"\A{DATE_PATTERN}T{CLOCK_PATTERN}(?:\.[0-9]{{1,6}})?Z\z"


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Return an interval of whole seconds."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    day = time.cast("date")
    micros_of_day = ((time - day.cast("timestamp_ntz")) * MICROS_PER_SECOND).cast(
        "long"
    )
    return (
        F.unix_date(day).cast("long") * (SECONDS_PER_DAY * MICROS_PER_SECOND)
        + micros_of_day
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`. Inverse of `epoch_micros`."""
    return timestamp_literal(datetime(1970, 1, 1)) + micros * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in microseconds."""
    return epoch_micros(end) - epoch_micros(start)


def window_start(time: Column, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window of length `seconds` that contains `time`."""
    return time - F.pmod(
        epoch_micros(time), F.lit(seconds * MICROS_PER_SECOND)
    ) * F.expr("INTERVAL '0.000001' SECOND")


def window_end(time: Column, seconds: int) -> Column:
    """Return the exclusive end of the window that contains `time`."""
    return window_start(time, seconds) + seconds_interval(seconds)


def to_instant(time: Column) -> Column:
    """Convert to the timezone-aware `timestamp` type that watermarks require."""
    return F.timestamp_micros(epoch_micros(time))


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware `timestamp` to a UTC `timestamp_ntz`. Inverse of `to_instant`."""
    return from_epoch_micros(F.unix_micros(instant))


def format_exact(time: Column) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ssZ`, with as many fractional digits as the value needs."""
    return F.concat(_format_iso(time), F.lit("Z"))


def format_seconds(time: Column) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ssZ`, truncating fractional seconds."""
    return F.concat(F.substring_index(_format_iso(time), ".", 1), F.lit("Z"))


def format_micros(time: Column) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ss.SSSSSSZ`."""
    fraction = F.lpad(
        F.pmod(epoch_micros(time), F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
    return F.concat(
        F.substring_index(_format_iso(time), ".", 1), F.lit("."), fraction, F.lit("Z")
    )


def parse_utc(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` followed by up to six fractional digits and `Z`. Invalid timestamps yield null."""
    return F.when(
        text.rlike(_UTC_TIME), F.substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    )


def _format_iso(time: Column) -> Column:
    return F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
