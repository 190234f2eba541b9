"""String column helpers for comma-separated lists, keywords and JSON."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    collect_set,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    translate,
    trim,
    when,
)

_ID_ITEM_PATTERN = r"(?<![^,]) *+([0-9]{1,18}+) *+(?![^,])"
_INVALID_ITEM_PATTERN = r"(?<![^,])(?! *+[0-9]{0,18}+ *+(?![^,]))"


def parse_ids(text: Column | str) -> Column:
    """Extract the ids (items of 1 to 18 digits after trimming spaces) from a comma-separated list.

    Order and duplicates are preserved. The array is empty, never null, if there are no ids.
    """
    ids = regexp_extract_all(text, lit(_ID_ITEM_PATTERN), 1).cast("array<bigint>")
    return coalesce(ids, array().cast("array<bigint>"))


def has_invalid_id(text: Column) -> Column:
    """Check whether a comma-separated list contains an item that is neither blank nor a valid id."""
    return text.isNotNull() & text.rlike(_INVALID_ITEM_PATTERN)


def parse_names(text: Column) -> Column:
    """Split a comma-separated list into its non-empty items, without trimming them."""
    return array_remove(split(coalesce(text, lit("")), ","), "")


def join_with_commas(values: Column) -> Column:
    return array_join(values.cast("array<string>"), ",")


def group_concat_distinct(value: Column | str) -> Column:
    """Aggregate a group's distinct non-null values into a comma-separated string, in ascending order."""
    return join_with_commas(sort_array(collect_set(value)))


def normalize_keyword(text: Column | str) -> Column:
    """Trim and collapse spaces and lowercase ASCII letters only. Return null for a blank keyword."""
    collapsed = regexp_replace(trim(text), " {2,}", " ")
    return when(
        trim(text) != "",
        translate(collapsed, string.ascii_uppercase, string.ascii_lowercase),
    )


def parse_json_object(
    text: Column, fields: Sequence[str], allow_unquoted_names: bool = False
) -> Column:
    """Parse top-level ``fields`` into a struct of strings. Return null unless ``text`` is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. Parsing the text as the first of two
    array elements forces it to consume the whole input. The second is a sentinel containing the input's hash, so
    the input cannot forge it. ``allow_unquoted_names`` permits unquoted field names.
    """
    fields_ddl = ", ".join(f"`{field}`: string" for field in fields)
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "allowUnquotedFieldNames": str(allow_unquoted_names).lower(),
    }
    digest = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(f',{{"{fields[0]}":"'), digest, lit('"}]'))

    def extract_single_object(values: Column) -> Column:
        return when(
            (size(values) == 2) & (get(values, 1)[fields[0]] == digest), get(values, 0)
        )

    return transform(
        array(from_json(wrapped, f"array<struct<{fields_ddl}>>", options)),
        extract_single_object,
    )[0]
