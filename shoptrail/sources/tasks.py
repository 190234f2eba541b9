"""Report tasks: an analyst's requested date range, cohort filters and page flow, specified as JSON."""

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from shoptrail.functions.text import parse_json_object, parse_ids, parse_names
from shoptrail.functions.times import parse_date
from shoptrail.sources.actions import DateRange

# Supported keys in a task's JSON object.
PARAMETERS = (
    "startDate",
    "endDate",
    "startAge",
    "endAge",
    "professionals",
    "cities",
    "sex",
    "keywords",
    "categoryIds",
    "targetPageFlow",
)


class InvalidTask(ValueError):
    """The task's parameters are not a JSON object with two real dates."""


@dataclass(frozen=True)
class Task:
    """A runnable report task. Empty or missing filters are ignored, and the age filter requires both bounds."""

    start_date: date
    end_date: date
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    sex: str | None = None
    keywords: tuple[str, ...] = ()
    category_ids: tuple[int, ...] = ()
    page_flow: tuple[int, ...] = ()

    @classmethod
    def from_json(cls, spark: SparkSession, text: str) -> "Task":
        """Parse a task with `parse_tasks`, allowing unquoted keys to support hand-written JSON."""
        request = spark.sql("VALUES (0) AS request(task_id)").withColumn(
            "task_params", lit(text).cast("string")
        )
        [parsed] = parse_tasks(request, bare_names=True).collect()
        if parsed.problem:
            raise InvalidTask(parsed.problem)
        return cls(
            *(
                tuple(value) if isinstance(value, list) else value
                for value in parsed.task
            )
        )

    @property
    def period(self) -> DateRange:
        return DateRange(self.start_date, self.end_date)

    def as_column(self) -> Column:
        """Return the task as a literal struct matching `parse_tasks`. Constant folding removes unused filters."""
        values = (getattr(self, field.name) for field in fields(self))
        return struct(
            *(
                lit(list(value) if isinstance(value, tuple) else value)
                for value in values
            )
        ).cast(
            "struct<start_date: date, end_date: date, start_age: bigint, end_age: bigint, "
            "professionals: array<string>, cities: array<string>, sex: string, keywords: array<string>, "
            "category_ids: array<bigint>, page_flow: array<bigint>>"
        )


def parse_tasks(requests: DataFrame, bare_names: bool = False) -> DataFrame:
    """Parse requests into ``task_id``, a typed ``task`` and ``problem`` (the validation error, or null if valid)."""
    params = col("given")
    task = struct(
        parse_date(params["startDate"]).alias("start_date"),
        parse_date(params["endDate"]).alias("end_date"),
        _parse_integer(params["startAge"]).alias("start_age"),
        _parse_integer(params["endAge"]).alias("end_age"),
        parse_names(params["professionals"]).alias("professionals"),
        parse_names(params["cities"]).alias("cities"),
        when(params["sex"] != "", params["sex"]).alias("sex"),
        parse_names(params["keywords"]).alias("keywords"),
        parse_ids(params["categoryIds"]).alias("category_ids"),
        parse_ids(params["targetPageFlow"]).alias("page_flow"),
    )
    validation_error = (
        when(params.isNull(), "the parameters are not a JSON object")
        .when(
            task["start_date"].isNull(),
            "startDate is missing or not a real yyyy-MM-dd day",
        )
        .when(
            task["end_date"].isNull(), "endDate is missing or not a real yyyy-MM-dd day"
        )
    )
    parsed = requests.select(
        "task_id",
        parse_json_object(col("task_params"), PARAMETERS, bare_names).alias("given"),
    )
    return parsed.select(
        "task_id", task.alias("task"), validation_error.alias("problem")
    )


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("long"))
