"""Unpivot a report run's stored output into one row per report, item and metric."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, format_string, lit

from shoptrail.functions.buckets import SESSION_BUCKETS
from shoptrail.jobs import reports
from shoptrail.operators.mentions import COUNT_COLUMNS
from shoptrail.operators.sampling import START_HOUR_KEY
from shoptrail.sinks.tables import RUN_ID_COLUMN, ReportRun


def extract_session_metrics(run: ReportRun) -> DataFrame:
    """Return metrics for the session distribution, hourly sample sizes, top categories and their top sessions."""
    sample_counts = (
        run.read(reports.SESSION_SAMPLE)
        .groupBy(RUN_ID_COLUMN, *START_HOUR_KEY)
        .agg(count("*").alias("sessions"))
    )
    hour_label = format_string(
        "%s %02d", col("start_date").cast("string"), "start_hour"
    )
    ratio_columns = [f"{bucket.name}_ratio" for bucket in SESSION_BUCKETS]
    metric_dfs = [
        _unpivot_metrics(
            run, reports.SESSION_STAT, lit("all"), ["session_count", *ratio_columns]
        ),
        _unpivot_metrics(
            run, reports.SESSION_SAMPLE, hour_label, ["sessions"], sample_counts
        ),
        _unpivot_metrics(
            run, reports.TOP_CATEGORIES, col("category_id"), COUNT_COLUMNS
        ),
        _unpivot_metrics(
            run,
            reports.TOP_SESSIONS,
            concat_ws(":", "category_id", "session_id"),
            ["click_count"],
        ),
    ]
    return reduce(DataFrame.union, metric_dfs)


def extract_conversion_metrics(run: ReportRun) -> DataFrame:
    transition = concat_ws("_", "from_page", "to_page")
    return _unpivot_metrics(
        run, reports.PAGE_CONVERSION, transition, ["transition_count", "convert_rate"]
    )


def extract_area_metrics(run: ReportRun) -> DataFrame:
    return _unpivot_metrics(
        run,
        reports.AREA_TOP_PRODUCTS,
        concat_ws(":", "area", "product_id"),
        ["click_count"],
    )


def _unpivot_metrics(
    run: ReportRun,
    report: str,
    item: Column,
    metrics: Sequence[str],
    df: DataFrame | None = None,
) -> DataFrame:
    id_columns = [
        RUN_ID_COLUMN,
        lit(report).alias("report"),
        item.cast("string").alias("item"),
    ]
    value_columns = [col(metric).cast("double").alias(metric) for metric in metrics]
    wide_df = (run.read(report) if df is None else df).select(
        *id_columns, *value_columns
    )
    return wide_df.unpivot(
        [RUN_ID_COLUMN, "report", "item"], list(metrics), "metric", "figure"
    )
