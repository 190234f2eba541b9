"""Default task and dates for the predefined queries."""

from datetime import UTC, date, datetime

from shoptrail.sources.tasks import Task

# Page ids in funnel order: home, search, listing, product, cart, order, payment.
PURCHASE_FLOW = (1, 2, 3, 4, 5, 6, 7)

MONTHLY_TASK = Task(
    date(2018, 6, 1),
    date(2018, 6, 30),
    start_age=20,
    end_age=50,
    page_flow=PURCHASE_FLOW,
)
MONTHLY_PARAMETERS = """{
    "startDate": "2018-06-01", "endDate": "2018-06-30", "startAge": 20, "endAge": 50,
    "professionals": "", "cities": "", "sex": "", "keywords": "", "categoryIds": "",
    "targetPageFlow": "1,2,3,4,5,6,7"
}"""

SHOP_TIMEZONE = "+08:00"

# Models are trained on events before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2018, 6, 25, tzinfo=UTC)
FORECAST_DAY = date(2018, 6, 30)
