"""Date, timestamp and season label helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

_SECONDS_PER_DAY = 86_400
_ISO_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_INSTANT = rf"\A({_ISO_DAY}T\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
_BASIC_INSTANT = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"


def parse_day(text: Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date, or return null if invalid. Any time is ignored."""
    date_str = F.substring(text, 1, 10)
    return F.when(date_str.rlike(_ISO_DAY), date_str.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. The offset defaults to UTC.

    Supports both the extended format and the basic format (no dashes or colons).
    """
    text = F.regexp_replace(text, rf"{_BASIC_INSTANT}(\d\d)", "$1-$2-$3T$4:$5:$6")
    text = F.regexp_replace(text, _BASIC_INSTANT, "$1-$2-$3T$4:$5")
    date_hour_minute, seconds, offset = (
        F.nullif(F.regexp_extract(text, _ISO_INSTANT, group), F.lit(""))
        for group in (1, 2, 3)
    )
    normalized = F.concat(
        date_hour_minute,
        F.coalesce(seconds, F.lit(":00")),
        F.coalesce(offset, F.lit("Z")),
    )
    return normalized.try_cast("timestamp")


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def on_utc_day(timestamp: Column, day: date) -> Column:
    """Check if ``timestamp`` is on ``day`` in UTC, using a range for Parquet predicate pushdown."""
    return (timestamp >= start_of_day(day)) & (
        timestamp < start_of_day(day + timedelta(days=1))
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def earlier_season(season: Column, lag: int) -> Column:
    """Shift a season label such as ``2019-20`` back by ``lag`` seasons."""
    start_year = F.substring_index(season, "-", 1).try_cast("int") - lag
    end_year = F.lpad(((start_year + 1) % 100).cast("string"), 2, "0")
    return F.concat(start_year.cast("string"), F.lit("-"), end_year)
