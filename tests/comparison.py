"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail import sql
from shoptrail.sources.schemas import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def query_statement(
    data_dir: str, name: str, query: str = "SELECT * FROM it"
) -> list[tuple]:
    """Run ``query`` with the named statement available as the CTE ``it``, and return its rows."""
    return collect_rows(
        run_sql(data_dir, f"WITH it AS ({sql.build_statement(name)}) {query}")
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = _to_arrow(result)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows))
        for rows in (collect_rows(result), expected)
    )
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} extra: {extra[:3]}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, name: str) -> None:
    """Assert that the column names, types and rows match the output of the named SQL statement."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, sql.build_statement(name))
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""

    def sum_subtree(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        return sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_subtree(collected_df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the number of shuffle records written by an already collected DataFrame."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_rows = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_rows + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_subtree(collected_df._jdf.queryExecution().executedPlan())


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
