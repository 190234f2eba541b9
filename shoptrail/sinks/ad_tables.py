"""Specifications of the tables maintained by the ad jobs."""

from dataclasses import replace

from shoptrail.sinks.tables import TableSpec

# ``banned_at`` is the five-second slot in which the user exceeded the limit, or null for pre-existing entries.
BLACKLIST = TableSpec(
    "ad_blacklist",
    "user_id bigint, banned_at timestamp",
    keys=("user_id",),
    cluster="user_id",
)

USER_CLICKS = TableSpec(
    "ad_user_click_count",
    "click_date date, user_id bigint, ad_id bigint, click_count bigint",
    keys=("click_date", "user_id", "ad_id"),
    partition="click_date",
    cluster="user_id",
)

# Accepted click counts per arrival slot, used to recompute bans when messages arrive out of order.
SLOT_CLICKS = TableSpec(
    "ad_slot_clicks",
    "user_id bigint, slot timestamp, click_date date, ad_id bigint, click_count bigint",
    keys=("user_id", "slot", "click_date", "ad_id"),
    cluster="user_id",
)
GEO_SLOT_CLICKS = replace(
    SLOT_CLICKS,
    schema=f"{SLOT_CLICKS.schema}, minute_start timestamp, province string, city string",
    keys=(*SLOT_CLICKS.keys, "minute_start", "province", "city"),
)

CITY_CLICKS = TableSpec(
    "ad_stat",
    "click_date date, province string, city string, ad_id bigint, click_count bigint",
    keys=("click_date", "province", "ad_id", "city"),
    partition="click_date",
    cluster="ad_id",
)

# ``ad_stat`` combines the baseline counts published before the stream started with the stream's running counts.
EARLIER_CITY_CLICKS = replace(CITY_CLICKS, name="ad_earlier_stat")
RUNNING_CITY_CLICKS = replace(
    CITY_CLICKS,
    name="ad_running_stat",
    schema=f"{CITY_CLICKS.schema}, dropped_clicks bigint",
)

PROVINCE_TOP_ADS = TableSpec(
    "ad_province_top3",
    "click_date date, province string, ranking int, ad_id bigint, click_count bigint",
    keys=("click_date", "province", "ad_id"),
    partition="click_date",
)

MINUTE_CLICKS = TableSpec(
    "ad_click_trend",
    "click_date date, minute_start timestamp, ad_id bigint, click_count bigint",
    keys=("click_date", "minute_start", "ad_id"),
    partition="click_date",
)
# Adds the hour and minute in the shop's time zone. ``minute_start`` disambiguates times that repeat when DST ends.
CLOCK_MINUTE_CLICKS = replace(
    MINUTE_CLICKS,
    schema=f"{MINUTE_CLICKS.schema}, click_hour int, click_minute int",
    keys=(*MINUTE_CLICKS.keys, "click_hour", "click_minute"),
)

REJECTED_MESSAGES = TableSpec(
    "ad_log_rejects",
    "message_id bigint, arrival_time timestamp, log_line string, reason string, arrival_date date",
    keys=("message_id",),
    partition="arrival_date",
)

# Batches that have been committed to all of the ad job's other tables.
FINISHED_BATCHES = TableSpec(
    "ad_finished_batches",
    "series string, batch_number bigint",
    keys=("series", "batch_number"),
)

CLICKS = TableSpec(
    "ad_clicks",
    "message_id bigint, arrival_time timestamp, click_time timestamp, click_date date, "
    "province string, city string, user_id bigint, ad_id bigint",
    keys=("message_id",),
    partition="click_date",
)
