"""Parse ad log messages into typed clicks. All transformations support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    get,
    size,
    split,
    substring,
    timestamp_millis,
    when,
)

from shoptrail.functions.times import (
    MINUTE,
    UTC_ZONE,
    time_bucket_start,
    utc_date,
    to_local_time,
)

# Fields are separated by single spaces: click time (epoch milliseconds), province, city, user ID and ad ID.
CLICK_LINE_PATTERN = r"^[0-9]{13} [^ ]++ [^ ]++ [0-9]{1,18} [0-9]{1,18}\z"


def is_click() -> Column:
    return col("log_line").isNotNull() & col("log_line").rlike(CLICK_LINE_PATTERN)


def extract_user_id() -> Column:
    """Extract the user ID from a message, or null if the message is malformed."""
    return when(is_click(), get(split("log_line", " "), 3).try_cast("long"))


def decode_clicks(messages: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Parse well-formed messages into clicks, with ``click_date`` in ``zone``. Input is not trimmed or repaired."""
    fields = split("log_line", " ")
    click_time = timestamp_millis(substring("log_line", 1, 13).try_cast("long"))
    return messages.filter(is_click()).select(
        "message_id",
        "arrival_time",
        click_time.alias("click_time"),
        utc_date(to_local_time(click_time, zone)).alias("click_date"),
        time_bucket_start(click_time, MINUTE).alias("minute_start"),
        get(fields, 1).alias("province"),
        get(fields, 2).alias("city"),
        get(fields, 3).try_cast("long").alias("user_id"),
        get(fields, 4).try_cast("long").alias("ad_id"),
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that `decode_clicks` drops, with a rejection reason and arrival date."""
    line = col("log_line")
    fields = split(line, " ")
    reason = (
        when(line.isNull() | (line == ""), "no_line")
        .when(size(fields) != 5, "wrong_field_count")
        .when(array_contains(fields, ""), "empty_field")
        .when(~line.rlike("^[0-9]{13} "), "bad_time")
        .otherwise("bad_id")
    )
    return messages.filter(~is_click()).select(
        "message_id",
        "arrival_time",
        "log_line",
        reason.alias("reason"),
        utc_date("arrival_time").alias("arrival_date"),
    )
