"""Explicit schemas for the input tables. Schema inference is not used."""

ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
AD_LOG = "ad_click_log"
BLACKLIST = "ad_blacklist"
USER_CLICKS = "ad_user_click_count"
CITY_CLICKS = "ad_stat"
TASKS = "report_task"

SCHEMAS = {
    ACTIONS: (
        "date string, user_id bigint, session_id string, page_id bigint, action_time string, "
        "search_keyword string, click_category_id bigint, click_product_id bigint, "
        "order_category_ids string, order_product_ids string, pay_category_ids string, "
        "pay_product_ids string, city_id bigint"
    ),
    USERS: "user_id bigint, username string, name string, age int, professional string, city string, sex string",
    PRODUCTS: "product_id bigint, product_name string, extend_info string",
    CITIES: "city_id bigint, city_name string, area string",
    # Arrival times are stored without a time zone; reading them as `timestamp` interprets them as UTC.
    AD_LOG: "message_id bigint, arrival_time timestamp, log_line string",
    BLACKLIST: "user_id bigint",
    USER_CLICKS: "date string, user_id bigint, ad_id bigint, click_count bigint",
    CITY_CLICKS: "date string, province string, city string, ad_id bigint, click_count bigint",
    TASKS: "task_id bigint, task_params string",
}
