"""UTC date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3600) * 3600)


def format_iso(instant: Column) -> Column:
    """Format a timestamp as ISO 8601 with a ``Z`` suffix, including six-digit microseconds if nonzero."""
    second_of_day = pmod(unix_seconds(instant), 86_400)
    micros = pmod(unix_micros(instant), 1_000_000)
    time_part = format_string(
        "T%02d:%02d:%02d",
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    suffix = when(micros == 0, "Z").otherwise(format_string(".%06dZ", micros))
    return concat(utc_date(instant).cast("string"), time_part, suffix)


def parse_iso(text: Column) -> Column:
    """Parse ISO 8601 text into a timestamp, assuming UTC if it has no offset; null for any other input."""
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    with_offset = (
        when(text.rlike(rf"\A(?=.{{16}}:){_DATE}{_TIME}{_OFFSET}\z"), text)
        .when(text.rlike(rf"\A{_DATE}{_TIME}{_OFFSET}\z"), with_seconds)
        .when(text.rlike(rf"\A{_DATE}{_TIME}\z"), concat(with_seconds, lit("Z")))
        .when(text.rlike(rf"\A{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp_ltz")
