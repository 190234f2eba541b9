"""Business labels for areas and products."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from shoptrail.functions.text import parse_json_object

# Market tier of each area: north and east (A), south and central (B), south-west and north-west (C).
AREA_LEVELS = {
    "华北": "A Level",
    "华东": "A Level",
    "华南": "B Level",
    "华中": "B Level",
    "西南": "C Level",
    "西北": "C Level",
}
OTHER_AREA_LEVEL = "D Level"


def area_level(area: Column, levels: Mapping[str, str] = AREA_LEVELS) -> Column:
    return coalesce(
        *(when(area == name, level) for name, level in levels.items()),
        lit(OTHER_AREA_LEVEL)
    )


def product_attributes(extend_info: Column) -> Column:
    """Parse a product's attributes, returning null if they are not a well-formed JSON object."""
    return parse_json_object(extend_info, ["product_status"])


def product_status(extend_info: Column) -> Column:
    """Return ``Self`` for first-party products (status 0) and ``Third Party`` for any other or unparseable status."""
    return when(
        product_attributes(extend_info)["product_status"] == "0", "Self"
    ).otherwise("Third Party")
