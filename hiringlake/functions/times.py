"""UTC date and time helpers for posting times, checkpoints and landing dates."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    month,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    unix_date,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

_MIN_EPOCH = int(datetime(1, 1, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH = int(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp())

_DATE = r"((?!0000)\d{4}-\d\d-\d\d)"
_HOURS_MINUTES = r"([01]\d|2[0-3]):([0-5]\d)"
_TIME = rf"{_HOURS_MINUTES}:([0-5]\d)"
_CHECKPOINT = rf"^{_DATE}(?:[T ]{_TIME}(?:\.\d+)?(?:Z|([+-]){_HOURS_MINUTES})?)?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def month_start_epoch(day: date) -> int:
    """Return midnight UTC on the first of ``day``'s month, in epoch seconds."""
    return int(datetime(day.year, day.month, 1, tzinfo=UTC).timestamp())


def valid_epoch_or_null(epoch: Column) -> Column:
    """Return the epoch seconds, or null if they are 0 (unset) or outside the years 1 to 9999."""
    return when((epoch != 0) & epoch.between(_MIN_EPOCH, _MAX_EPOCH), epoch)


def iso_time(epoch: Column) -> Column:
    """Format ``epoch`` as ``yyyy-MM-ddTHH:mm:ss`` after applying :func:`valid_epoch_or_null`."""
    timestamp = timestamp_add(
        "SECOND", valid_epoch_or_null(epoch), lit("1970").cast("timestamp_ntz")
    )
    return replace(timestamp.cast("string"), lit(" "), lit("T"))


def is_iso_time(text: Column) -> Column:
    """Check whether the text is a valid timestamp in the exact format of :func:`iso_time`."""
    return regexp_extract(text, rf"^{_DATE}T{_TIME}\z", 1).try_cast("date").isNotNull()


def iso_date(iso_timestamp: Column | str) -> Column:
    """Extract the date from an :func:`iso_time` string."""
    return substring(iso_timestamp, 1, 10).try_cast("date")


def checkpoint_epoch(stored: Column) -> Column:
    """Parse a stored checkpoint into epoch seconds, or null if it is malformed.

    Accepts a date with an optional time, fractional seconds (truncated) and UTC offset. Spark's
    cast is too lenient for pipeline state: it would parse a bare year or epoch digits as a time.
    """

    def extract_group(group: int) -> Column:
        return regexp_extract(stored, _CHECKPOINT, group)

    def extract_int(group: int) -> Column:
        return coalesce(extract_group(group).try_cast("int"), lit(0))

    seconds_of_day = extract_int(2) * 3600 + extract_int(3) * 60 + extract_int(4)
    utc_offset = when(extract_group(5) == "-", -1).otherwise(1) * (
        extract_int(6) * 3600 + extract_int(7) * 60
    )
    return (
        midnight_epoch(extract_group(1).try_cast("date")) + seconds_of_day - utc_offset
    )


def midnight_epoch(date_col: Column | str) -> Column:
    """Return 00:00 UTC on the given date, in epoch seconds."""
    return unix_date(date_col).cast("bigint") * SECONDS_PER_DAY


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def landing_date(file_name: Column | str) -> Column:
    """Extract the date from a ``jobs_yyyy-MM-dd*.json`` name, or null if missing or invalid."""
    return regexp_extract(file_name, rf"(?s)^jobs_{_DATE}.*\.json\z", 1).try_cast(
        "date"
    )


def month_index(date_col: Column | str) -> Column:
    """Convert a date to an index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col) - 1


def month_label(index: Column) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    label = format_string("%04d-%02d", floor(index / 12), index % 12 + 1)
    return when(index.isNotNull(), label)
