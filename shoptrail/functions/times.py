"""Strict time parsing and UTC calendar arithmetic that do not depend on the session's time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    length,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

UTC_ZONE = "UTC"
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_valid_date(text: Column) -> Column:
    """Whether ``text`` is a real day written exactly ``yyyy-MM-dd``. False for null."""
    return text.rlike(rf"{_DATE_PATTERN}\z") & text.try_cast("date").isNotNull()


def is_valid_timestamp(text: Column) -> Column:
    """Whether ``text`` is a real time written exactly ``yyyy-MM-dd H:mm:ss``. False for null."""
    return (
        text.rlike(rf"{_DATE_PATTERN} {_TIME_PATTERN}\z")
        & text.try_cast("date").isNotNull()
    )


def parse_date(text: Column) -> Column:
    """The day written ``yyyy-MM-dd``, or null."""
    return when(is_valid_date(text), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """The day written ``yyyyMMdd``, or null."""
    dashed = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(length(text) == 8, parse_date(dashed))


def parse_utc_timestamp(text: Column) -> Column:
    """The instant named by a text that has passed `is_time`.

    The fields are read by position from the right, which copes with one-digit hours and is several times
    cheaper than a formatter.
    """
    hours, minutes, seconds = (
        substring(text, place, 2).try_cast("int") for place in (-8, -5, -2)
    )
    midnight = unix_date(text.try_cast("date")).cast("long") * DAY
    return timestamp_seconds(midnight + hours * HOUR + minutes * MINUTE + seconds)


def time_bucket_index(time: Column | str, seconds: int) -> Column:
    """The number of the epoch-aligned slot of ``seconds`` that holds ``time``."""
    return floor(unix_seconds(time) / seconds)


def time_bucket_start(time: Column | str, seconds: int) -> Column:
    """``time`` cut down to a multiple of ``seconds``."""
    return timestamp_seconds(time_bucket_index(time, seconds) * seconds)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def to_local_time(time: Column | str, zone: str) -> Column:
    """``time`` moved so that its UTC day, hour and minute are those of ``zone``, a name or an offset like +08:00."""
    return from_utc_timestamp(time, zone)


def utc_hour(time: Column | str) -> Column:
    return pmod(time_bucket_index(time, HOUR), lit(24)).cast("int")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """``isin`` for dates. They travel as text, since Java's old date class mangles those before 1583."""
    return col(column).isin([lit(day.isoformat()).cast("date") for day in days])
