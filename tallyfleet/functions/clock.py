"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DatetimeLike = datetime | str

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_RECORD_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def as_utc(dt: DatetimeLike) -> datetime:
    """Convert a datetime or ISO 8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(dt, str):
        dt = datetime.fromisoformat(dt)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def subtract_seconds(dt: DatetimeLike, seconds: int) -> datetime:
    """Return the UTC datetime `seconds` before `dt`."""
    return as_utc(dt) - timedelta(seconds=seconds)


def epoch_micros(dt: DatetimeLike) -> int:
    """Convert `dt` to microseconds since the Unix epoch."""
    return (as_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: DatetimeLike) -> Column:
    """Return `dt` as a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round `value` down to the nearest multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def bucket_start(ts: Column | str, seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned bucket of width `seconds` that contains `ts`."""
    return F.timestamp_micros(
        floor_to_multiple(
            F.unix_micros(ts), F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
        )
    )


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def interval_end(ts_col: str, seconds: Column) -> Column:
    """Return the end of the timestamp's epoch-aligned interval, or the timestamp itself if `seconds` is null or <= 0."""
    return F.when(
        seconds > 0, add_seconds(bucket_start(ts_col, seconds), seconds)
    ).otherwise(F.col(ts_col))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def format_record_time(ts: Column | str) -> Column:
    """A timestamp as records spell it: UTC, like 2025-06-30 12:07:30."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")


def format_iso_timestamp(ts: Column | str, precision: int = 0) -> Column:
    """Format a timestamp as ISO 8601 UTC with exactly `precision` fractional digits, e.g. 2025-06-30T12:07:30.250Z."""
    formatted = F.translate(format_record_time(ts), " ", "T")
    if precision:
        micros = F.lpad(
            F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
        )
        formatted = F.concat(formatted, F.lit("."), F.rpad(micros, precision, "0"))
    return F.concat(formatted, F.lit("Z"))


def parse_record_time(text: Column, tz: str = "Z") -> Column:
    """Parse a record timestamp in time zone `tz`. Return null unless it is exactly a valid yyyy-MM-dd HH:mm:ss."""
    return F.when(
        text.rlike(_RECORD_TIME_PATTERN),
        F.concat(text, F.lit(f" {tz}")).try_cast("timestamp_ltz"),
    )
