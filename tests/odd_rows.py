"""Edge-case rows at and beyond every boundary the jobs check. The malformed text is synthetic test data."""

import json
import random
from datetime import datetime, timedelta

from tests.builders import make_action, at, click, clicks, message, user, make_visit

BAD_DATES = [
    None,
    "",
    "2018-06-31",
    "2018-6-01",
    " 2018-06-01",
    "2018-06-01\n",
    "0000-01-01",
    "２018-06-01",
    "20180601",
]
BAD_TIMES = [
    None,
    "",
    "2018-06-01",
    "2018-06-01 24:00:00",
    "2018-06-01 23:60:00",
    "2018-06-01 23:59:60",
    "2018-02-30 1:00:00",
    "2018-06-01 003:00:00",
    "2018-06-01 3:4:05",
    "2018-06-01  3:04:05",
    "2018-06-01 03:04:05\n",
    "2018-06-01 03:04:05.0",
]
ID_LISTS = [
    None,
    "",
    ",",
    "1,2,",
    " 3 , 4",
    "007,7",
    "1234567890123456789,2",
    "-1,1 2,\t5,5\n,٣,x",
    "2,2,2",
    "1,2,3,4,5",
]
KEYWORDS = [
    None,
    "",
    " ",
    " Red  Shoe ",
    "red shoe",
    "RED\tSHOE",
    "É",
    "é",
    "é",
    "😀",
    "￮",
    'a,"b"\n',
]
BAD_LINES = [
    None,
    "",
    "1529841600000 north alton 1",
    "1529841600000 north alton 1 1 ",
    "1529841600000 north alton 1 1\n",
    "1529841600000  alton 1 1",
    "1529841600000 north alton -1 1",
    "1529841600000 north alton 1 1234567890123456789",
    "15298416000001 north alton 1 1",
    "9999999999999999999 north alton 1 1",
]
ATTRIBUTES = [
    '{"product_status": "0"}',
    ' {"product_status": 0} ',
    '{"product_status": 0} junk',
    '{"product_status": 0}{}',
    '{"product_status":0},null] junk',
    '{"product_status":0},{"product_status":"0"}] junk',
    "{'product_status': 0}",
    '[{"product_status": 0}]',
    '{"product_status": [0]}',
    '{"Product_Status": 0}',
    "null",
    "0",
]
JUNE = {"startDate": "2018-06-01", "endDate": "2018-06-30"}
TASKS = [
    {"startDate": "2018-06-30", "endDate": "2018-06-01", "targetPageFlow": "1,2"},
    {"startDate": "1900-01-01", "endDate": "2999-12-31", "targetPageFlow": "1,1,1,2"},
    {
        "startDate": "2018-06-30",
        "endDate": "2018-06-30",
        "targetPageFlow": "1, 2,x,3,1,2",
    },
    {"startDate": "2018-07-01", "endDate": "2018-07-02", "targetPageFlow": "3,2,1"},
    {**JUNE, "startAge": 20.5, "endAge": 30, "keywords": ",red shoe,😀"},
    {**JUNE, "startAge": -1, "endAge": "0", "categoryIds": "x", "professionals": ","},
    {**JUNE, "categoryIds": 3, "sex": "Male", "targetPageFlow": 4},
    {"startDate": 20180601, "endDate": "2018-06-30"},
    [JUNE],
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    users = [
        user(9000 + i, age, sex="Male")
        for i, age in enumerate([19, 20, 50, 51, None, -1, 0, 30])
    ]
    products = [
        {"product_id": 9000 + i, "extend_info": text}
        for i, text in enumerate(ATTRIBUTES)
    ]
    task_params = [
        *map(json.dumps, TASKS),
        json.dumps(JUNE) + " junk",
        json.dumps(JUNE) + ",null] junk",
    ]
    click_counts = [
        ("20180624", 9104, 150),
        ("20180624", 9105, 99),
        ("20180623", 9106, 500),
        ("20180631", 9106, 1),
        ("2018624", 9106, 1),
    ]
    ad_stats = [
        ("2018-06-24", 1, 7),
        ("2018-06-24", 999, 1),
        ("2018-6-24", 1, 1),
        ("2018-06-31", 1, 1),
    ]
    return {
        "user_visit_action": _make_invalid_actions()
        + _make_boundary_actions()
        + _make_messy_session_actions(),
        "user_info": [*users, user(9010, professional="all", sex="all")],
        "product_info": products,
        "ad_click_log": _make_edge_case_messages(),
        "ad_blacklist": [{"user_id": 9110}, {"user_id": 9110}, {"user_id": 9199}],
        "ad_user_click_count": [
            {"date": day, "user_id": user_id, "ad_id": 1, "click_count": count}
            for day, user_id, count in click_counts
        ],
        "ad_stat": [
            {
                "date": day,
                "province": "north",
                "city": "alton",
                "ad_id": ad_id,
                "click_count": count,
            }
            for day, ad_id, count in ad_stats
        ],
        "report_task": [
            {"task_id": 100 + i, "task_params": text}
            for i, text in enumerate(task_params)
        ],
    }


def _make_invalid_actions() -> list[dict]:
    return [
        make_action(None),
        make_action(""),
        *(make_action(date=text, click_category_id=1) for text in BAD_DATES),
        *(make_action(action_time=text, click_product_id=1) for text in BAD_TIMES),
    ]


def _make_boundary_actions() -> list[dict]:
    order = {"order_product_ids": "9000,9000,9001"}
    payment = {"pay_product_ids": "9000"}
    chain_user_ids = random.Random(1).sample(range(9200, 9214), 14)
    return [
        *make_visit("whole flow", [1, 9, 2, 2, 3, 4, 5, 6, 7], at(3596), user=9001),
        *make_visit(
            "before 1970",
            [1, 2, 3],
            datetime(1969, 12, 31, 23, 59, 59),
            user=9002,
            date="2018-06-05",
        ),
        *make_visit("long ago", [1, 2], datetime(999, 1, 1), user=9003),
        *make_visit(" ", [1, 2], user=None),
        *[make_action("copies", page=2, user=9007)] * 7,
        make_action("copies", page=2, user=9007, action_time="2018-06-24 3:00:00"),
        make_action("copies", page=2, user=9007, action_time="2018-06-24 03:00:00"),
        make_action("in time", user=9100, **order),
        make_action("in time", at(1800), user=9100, **payment),
        make_action("too late", user=9101, **order),
        make_action("too late", at(-1), user=9101, **payment),
        make_action("too late", at(1801), user=9101, **payment),
        *(
            make_action("much later", at(days=3), user=9010, **fields)
            for fields in (payment, payment)
        ),
        make_action("much later", user=9010, **order),
        *(
            make_action(
                "after ads", at(3600 * hours + offset_seconds), user=9120, **payment
            )
            for hours in (0, 1, 24)
            for offset_seconds in (0, 1)
        ),
        *(
            make_action(f"chain {i}", user=user_id)
            for i in range(13)
            for user_id in chain_user_ids[i : i + 2]
        ),
    ]


def _make_messy_session_actions() -> list[dict]:
    """Build a few long sessions around the end of June with tied timestamps, duplicates and late-arriving rows."""
    rng = random.Random(2)
    rows = []
    for _ in range(900):
        event_time = datetime(2018, 6, 30, 21) + timedelta(
            hours=rng.randrange(6), seconds=rng.randrange(-4, 4)
        )
        row = make_action(
            rng.choice(
                ["tangle", "tangle", "tangle", "Tangle", f"knot {rng.randrange(40)}"]
            ),
            event_time,
            rng.choice([1, 1, 2, 2, 3, 4, 7]),
            rng.choice([None, *range(9001, 9009)]),
            date=(event_time + timedelta(days=rng.choice([0, 0, 0, 1, 2])))
            .date()
            .isoformat(),
            search_keyword=rng.choice([None] * 60 + KEYWORDS),
            click_category_id=rng.choice([None, -1, -5, 1, 2, 11]),
            click_product_id=rng.choice([None, -1, -7, *range(9000, 9011)]),
            city_id=rng.choice([None, 1, 11, 2, 999]),
        )
        for column in (
            "order_category_ids",
            "order_product_ids",
            "pay_category_ids",
            "pay_product_ids",
        ):
            row[column] = rng.choice([None] * 30 + ID_LISTS)
        rows += [row] * rng.choice([1, 1, 1, 2, 5])
    return rows


def _make_edge_case_messages() -> list[dict]:
    midnight = at(hours=12)
    click_bursts = [
        (9110, 0),
        (9111, 0),
        (9111, 1),
        (9112, 1),
        (9112, 2),
        (9109, 2),
        (9113, 3),
    ]
    return [
        *map(message, BAD_LINES),
        *clicks(100, user=9101),
        *clicks(120, user=9102),
        *clicks(3, at(days=3), user=9102, ad=2),
        *clicks(160, midnight - timedelta(seconds=80), user=9103),
        *clicks(12, user=9104),
        *clicks(12, user=9105, every=3),
        *clicks(2, user=9106),
        *clicks(101, user=9107, every=864),
        *clicks(110, user=9108, every=0),
        *(
            row
            for user_id, minute in click_bursts
            for row in clicks(5, at(minutes=minute), user=user_id, ad=7)
        ),
        *clicks(5, midnight - timedelta(seconds=60), every=30, user=9114),
        *clicks(5, every=30.001, user=9115),
        *(click(at(seconds), user=9116) for seconds in (0, 10, 60, 70)),
        click(at(35), user=9116, arrival=at(days=6)),
        *(
            click(user=9117, arrival=at(3600 + offset_seconds))
            for offset_seconds in (0, 0.000001, -3600.0005)
        ),
        *(
            click(user=user_id, ad="003", place=place)
            for user_id in ("09118", 9118)
            for place in ("all all", "North a_b")
        ),
        *(click(user=9120, ad=ad_id) for ad_id in (5, 4)),
        click(datetime(1970, 1, 1), user=9119, arrival=at()),
        click(at(days=5), user=9119, arrival=at()),
    ]
