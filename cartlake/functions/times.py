"""Date and timestamp parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.numbers import DECIMAL_NUMBER_PATTERN

MICROS_PER_DAY = 86_400_000_000

_SECONDS_PER_DAY = 86_400
# The first epoch second of year 1 and the last of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799
# In string fields, numbers at or below this threshold are placeholders rather than timestamps.
_MIN_EPOCH_SECONDS = 1_000_000_000

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_NAIVE_DATETIME_PATTERN = rf"^{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z"
_ISO_DATETIME_PATTERN = rf"^{_DATE_PATTERN}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
# Maps each accepted date pattern to the replacement that puts it in year-month-day order.
_DATE_FORMATS = {
    rf"^{_YEAR_PATTERN}-\d\d?-\d\d?\z": "$0",
    rf"^(\d\d?)-(\d\d?)-({_YEAR_PATTERN})\z": "$3-$2-$1",
    rf"^(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z": "$3-$1-$2",
}


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_month(text: Column) -> Column:
    """Extract ``YYYY-MM`` from a strict ``YYYY-MM-DD`` date, returning null if invalid."""
    return F.when(parse_iso_date(text).isNotNull(), F.substring(text, 1, 7))


def parse_mixed_date(text: Column) -> Column:
    """Parse a year-month-day, day-month-year or month/day/year date, returning null if invalid."""
    candidates = [
        F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))
        for pattern, replacement in _DATE_FORMATS.items()
    ]
    return F.coalesce(*candidates).try_cast("date")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime (UTC if it has no offset), returning null if invalid."""
    with_minutes = F.regexp_replace(text, r"^.{10}\z", "$0T00:00")
    with_seconds = F.regexp_replace(with_minutes, r"^.{16}(?!:)", "$0:00")
    parsed = F.regexp_replace(with_seconds, _NAIVE_DATETIME_PATTERN, "$0Z").try_cast(
        "timestamp"
    )
    return F.when(
        text.rlike(_NAIVE_DATETIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    ).when(
        text.rlike(_ISO_DATETIME_PATTERN) & _in_timestamp_range(F.unix_seconds(parsed)),
        parsed,
    )


def parse_epoch_timestamp(text: Column) -> Column:
    """Parse epoch seconds with microsecond precision, returning null outside years 1 to 9999."""
    return F.when(
        _in_timestamp_range(text.try_cast("double")),
        F.timestamp_seconds(text.try_cast("decimal(18,6)")),
    )


def parse_epoch_or_iso_timestamp(text: Column) -> Column:
    """Parse a timestamp from a column that mixes epoch seconds and ISO 8601."""
    from_epoch = F.when(
        text.try_cast("double") > _MIN_EPOCH_SECONDS, parse_epoch_timestamp(text)
    )
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), from_epoch).otherwise(
        parse_iso_timestamp(text)
    )


def parse_batch_timestamp(batch_id: Column) -> Column:
    """Parse a ``YYYYMMDD_HHMMSS`` batch id as a UTC timestamp, returning null for any other id.

    This runs on every ingested row, so it uses arithmetic, which is cheaper than timestamp parsing.
    """
    pattern = rf"^{_YEAR_PATTERN}\d{{4}}_(?:[01]\d|2[0-3])[0-5]\d[0-5]\d\z"
    date_parts = [
        F.substring(batch_id, start, width) for start, width in ((1, 4), (5, 2), (7, 2))
    ]
    seconds = F.unix_date(F.concat_ws("-", *date_parts).try_cast("date")).cast("bigint")
    for start, base in ((10, 24), (12, 60), (14, 60)):
        seconds = seconds * base + F.substring(batch_id, start, 2).try_cast("int")
    return F.when(batch_id.rlike(pattern), F.timestamp_seconds(seconds))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_date(timestamp: Column) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp for the start of ``day`` in UTC."""
    return F.timestamp_micros(F.unix_date(day) * MICROS_PER_DAY)


def _in_timestamp_range(seconds: Column) -> Column:
    """Check both timestamp bounds in one comparison to avoid parsing the input twice."""
    midpoint = (_FIRST_SECOND + _LAST_SECOND) / 2
    return F.abs(F.floor(seconds) - midpoint) <= _LAST_SECOND - midpoint
