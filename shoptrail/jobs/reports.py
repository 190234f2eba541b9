"""Report jobs. Each runs one task, or a table of tasks, and appends its reports under a new run id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from shoptrail.operators import categories, cohorts, pages, regions, sampling, sessions
from shoptrail.operators.mentions import CATEGORY_COLUMNS, COUNT_COLUMNS
from shoptrail.sinks.tables import ReportRun, Store
from shoptrail.sources.actions import DateRange
from shoptrail.sources.shop import Shop
from shoptrail.sources.tasks import Task
from shoptrail.workspace import Scratch, cached, run_concurrently

SESSION_STAT = "session_stat"
SESSION_SAMPLE = "session_random_extract"
SESSION_DETAIL = "session_detail"
TOP_CATEGORIES = "top10_category"
TOP_SESSIONS = "top10_session"
PAGE_CONVERSION = "page_split_convert_rate"
AREA_TOP_PRODUCTS = "area_top3_product"
REJECTED_ACTIONS = "action_rejects"
REJECTED_TASKS = "task_rejects"


def run_all_reports(shop: Shop, store: Store, task_json: str) -> list[ReportRun]:
    """Run the session, page and area jobs for one task, and return their runs in that order.

    The action log is scanned once for the period's invalid actions, and each job writes them as its own ``rejects``.
    """
    period = Task.from_json(shop.spark, task_json).period
    with Scratch(shop.spark, "rejects") as scratch:
        rejects = scratch.table(shop.invalid_actions(period))
        return run_concurrently(
            shop.spark,
            lambda: run_session_report(shop, store, task_json, rejects=rejects),
            lambda: run_page_conversion(shop, store, task_json, rejects),
            lambda: run_area_top_products(shop, store, task_json, rejects),
        )


def run_session_report(
    shop: Shop,
    store: Store,
    task_json: str,
    sample_size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SEED,
    rejects: DataFrame | None = None,
) -> ReportRun:
    """Report a cohort's session duration and depth distributions, top categories and top sessions per category.

    The sample is drawn from the sessions of all known users, whether or not they are in the cohort.
    """
    task = Task.from_json(shop.spark, task_json)
    run = ReportRun(store)
    actions = shop.actions(task.period)
    with Scratch(shop.spark, "session-report") as scratch:
        aggregates, _ = run_concurrently(
            shop.spark,
            lambda: scratch.table(cohorts.preaggregate_sessions(actions, task)),
            lambda: _append_rejects(run, shop, task.period, rejects),
        )
        user_sessions = scratch.table(
            cohorts.mark_cohort(aggregates, shop.users(), task).drop(
                *sessions.USER_ATTRIBUTES
            )
        )
        cohort = user_sessions.filter("in_cohort")
        category_counts = aggregates.filter(isnotnull("category_id")).select(
            "session_id", "category_id", *COUNT_COLUMNS
        )
        run_concurrently(
            shop.spark,
            lambda: run.append(
                SESSION_STAT, _with_null_task_id(sessions.compute_distribution(cohort))
            ),
            lambda: _append_sample(
                run,
                actions,
                sampling.sample_sessions_by_hour(user_sessions, sample_size, seed),
            ),
            lambda: _append_rankings(
                run, category_counts.join(cohort, "session_id", "left_semi")
            ),
        )
    return run


def run_page_conversion(
    shop: Shop, store: Store, task_json: str, rejects: DataFrame | None = None
) -> ReportRun:
    """Report the conversion rate of each step in the task's page flow. Actions are filtered by date range only."""
    task = Task.from_json(shop.spark, task_json)
    report = pages.compute_flow_conversion(shop.actions(task.period), task.page_flow)
    return _run_with_rejects(shop, store, task.period, PAGE_CONVERSION, report, rejects)


def run_area_top_products(
    shop: Shop, store: Store, task_json: str, rejects: DataFrame | None = None
) -> ReportRun:
    """Report each area's most clicked products. Actions are filtered by the task's date range only."""
    task = Task.from_json(shop.spark, task_json)
    clicks = regions.area_product_clicks(
        shop.product_clicks(task.period), shop.cities()
    )
    report = regions.top_products(clicks, shop.products())
    return _run_with_rejects(
        shop, store, task.period, AREA_TOP_PRODUCTS, report, rejects
    )


def run_requested_session_reports(shop: Shop, store: Store) -> ReportRun:
    """Report the session distribution of every runnable task, and record the reason for each rejected task."""
    all_tasks, run = shop.tasks(), ReportRun(store)
    tasks, period = cohorts.get_runnable_tasks(all_tasks)
    task_cohorts = cohorts.build_task_cohorts(shop.actions(period), shop.users(), tasks)
    report = (
        tasks.select("task_id")
        .join(
            sessions.compute_distribution(task_cohorts, ["task_id"]), "task_id", "left"
        )
        .fillna(0)
    )
    rejected = all_tasks.select("task_id", col("problem").alias("reason")).dropna()
    run_concurrently(
        shop.spark,
        lambda: run.append(SESSION_STAT, report),
        lambda: run.append(REJECTED_TASKS, rejected),
    )
    return run


def run_requested_rankings(shop: Shop, store: Store) -> ReportRun:
    """Report the top categories of every runnable task's cohort, and the sessions that clicked them most."""
    (tasks, period), run = cohorts.get_runnable_tasks(shop.tasks()), ReportRun(store)
    task_cohorts = cohorts.build_task_cohorts(shop.actions(period), shop.users(), tasks)
    with Scratch(shop.spark, "task-rankings") as scratch:
        counts = scratch.table(
            categories.task_category_counts(
                shop.actions(period, having=CATEGORY_COLUMNS), task_cohorts
            )
        )
        run.append(TOP_CATEGORIES, categories.top_categories_per_task(counts))
        run.append(
            TOP_SESSIONS,
            categories.top_sessions_per_task(counts, run.read(TOP_CATEGORIES)),
        )
    return run


def _with_null_task_id(report: DataFrame) -> DataFrame:
    """Prepend a null ``task_id``. Tasks passed as JSON have no id but share output tables with stored tasks."""
    return report.select(lit(None).cast("long").alias("task_id"), "*")


def _append_sample(
    run: ReportRun, actions: DataFrame, sampled_sessions: DataFrame
) -> None:
    """Append a summary and all the actions of each sampled session."""
    with Scratch(actions.sparkSession, "drawn-actions") as scratch:
        # Materialize instead of caching: concurrent writes would each scan the log to fill the cache on their executors.
        sampled_actions = scratch.table(
            sampling.drawn_actions(actions, sampled_sessions)
        )
        run_concurrently(
            actions.sparkSession,
            lambda: run.append(
                SESSION_DETAIL, sampling.to_session_details(sampled_actions)
            ),
            lambda: run.append(
                SESSION_SAMPLE,
                sampling.describe_sample(sampled_sessions, sampled_actions),
            ),
        )


def _append_rankings(run: ReportRun, category_counts: DataFrame) -> None:
    with cached(category_counts):
        run.append(
            TOP_CATEGORIES,
            _with_null_task_id(categories.top_categories(category_counts)),
        )
        clicks = categories.clicks_on_top_categories(
            category_counts, run.read(TOP_CATEGORIES)
        )
        run.append(TOP_SESSIONS, _with_null_task_id(categories.top_sessions(clicks)))


def _run_with_rejects(
    shop: Shop,
    store: Store,
    period: DateRange,
    table: str,
    report: DataFrame,
    rejects: DataFrame | None,
) -> ReportRun:
    run = ReportRun(store)
    run_concurrently(
        shop.spark,
        lambda: run.append(table, report),
        lambda: _append_rejects(run, shop, period, rejects),
    )
    return run


def _append_rejects(
    run: ReportRun, shop: Shop, period: DateRange, rejects: DataFrame | None
) -> None:
    """Append the period's invalid actions, scanning the action log unless ``rejects`` is provided."""
    run.append(
        REJECTED_ACTIONS, shop.invalid_actions(period) if rejects is None else rejects
    )
