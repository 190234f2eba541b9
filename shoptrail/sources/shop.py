"""Read the shop's input tables from a directory of Parquet datasets or from the catalog."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoptrail.functions.times import is_valid_date, parse_compact_date, parse_date
from shoptrail.sources import schemas
from shoptrail.sources.actions import (
    DateRange,
    normalize_actions,
    get_rejected_actions,
    filter_any_populated,
)
from shoptrail.sources.ad_log import decode_clicks
from shoptrail.sources.tasks import parse_tasks

CATALOG_TABLES = (schemas.ACTIONS, schemas.USERS, schemas.PRODUCTS)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


class Shop:
    """Lazy, typed views of the tables stored as ``<folder>/<table>.parquet``.

    If ``database`` is set, actions, users and products are read from the catalog tables created there by the
    warehouse load. ``actions`` overrides the action log path, e.g. to read a log with crawler traffic removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        actions: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.database = database
        self._elsewhere = {schemas.ACTIONS: actions} if actions else {}

    def raw(self, table: str) -> DataFrame:
        """Read a raw table using its declared schema."""
        if self.database and table in CATALOG_TABLES and table not in self._elsewhere:
            return self.spark.table(f"{self.database}.{table}").to(
                StructType.fromDDL(schemas.SCHEMAS[table])
            )
        return self.spark.read.schema(schemas.SCHEMAS[table]).parquet(self.path(table))

    def check_schema(self, table: str) -> None:
        """Raise on missing or mistyped columns. An explicit schema alone would read missing columns as null."""
        actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in StructType.fromDDL(schemas.SCHEMAS[table])
            if actual_types.get(field.name, "").removesuffix("_ntz")
            != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")

    def actions(
        self, date_range: DateRange | None = None, having: Sequence[str] = ()
    ) -> DataFrame:
        """Return valid typed actions, optionally within ``date_range`` and with any ``having`` column populated."""
        raw_df = self.raw(schemas.ACTIONS)
        if date_range:
            raw_df = raw_df.filter(date_range.covers_raw_date())
        return normalize_actions(
            filter_any_populated(raw_df, *having) if having else raw_df
        )

    def product_clicks(self, date_range: DateRange | None = None) -> DataFrame:
        return self.actions(date_range, having=["click_product_id"])

    def invalid_actions(self, date_range: DateRange) -> DataFrame:
        """Return rejected actions in ``date_range``, plus all rows with invalid dates, which could be in any range."""
        return get_rejected_actions(
            self.raw(schemas.ACTIONS).filter(
                date_range.covers_raw_date() | ~is_valid_date(col("date"))
            )
        )

    def filing_days(self) -> list[date]:
        """Return the distinct valid dates in the action log, oldest first. Only the date column is read."""
        dates_df = (
            self.raw(schemas.ACTIONS)
            .select("date")
            .distinct()
            .select(parse_date(col("date")))
        )
        return sorted(day for (day,) in dates_df.distinct().collect() if day)

    def users(self) -> DataFrame:
        return self.raw(schemas.USERS)

    def products(self) -> DataFrame:
        return self.raw(schemas.PRODUCTS)

    def cities(self) -> DataFrame:
        return self.raw(schemas.CITIES)

    def tasks(self) -> DataFrame:
        return parse_tasks(self.raw(schemas.TASKS))

    def ad_log(self) -> DataFrame:
        return self.raw(schemas.AD_LOG)

    def ad_clicks(self) -> DataFrame:
        """Return all well-formed ad clicks, including those from blacklisted users."""
        return decode_clicks(self.ad_log())

    def blacklist(self) -> DataFrame:
        """Return blacklisted user IDs, which may contain duplicates."""
        return self.raw(schemas.BLACKLIST)

    def stored_user_clicks(self) -> DataFrame:
        """Return historical click counts per date, user and ad, dropping rows with invalid dates."""
        parsed_df = self.raw(schemas.USER_CLICKS).withColumn(
            "date", parse_compact_date(col("date"))
        )
        return parsed_df.dropna(subset="date").withColumnRenamed("date", "click_date")

    def stored_city_clicks(self) -> DataFrame:
        """Return previously published click counts per date, city and ad, dropping rows with invalid dates."""
        parsed_df = self.raw(schemas.CITY_CLICKS).withColumn(
            "date", parse_date(col("date"))
        )
        return parsed_df.dropna(subset="date").withColumnRenamed("date", "click_date")

    def path(self, table: str) -> str:
        return self._elsewhere.get(table, f"{self.folder}/{table}.parquet")
