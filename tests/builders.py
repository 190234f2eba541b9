"""Builders for small input rows and tables. All test data is synthetic."""

import itertools
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.schemas import ACTIONS, AD_LOG, SCHEMAS

NOON = datetime(2018, 6, 24, 12)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us"),
}

_message_ids = itertools.count(10_000_000)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from noon on 24 June 2018."""
    return NOON + timedelta(seconds=seconds, **timedelta_kwargs)


def make_action(
    session: str | None = "s",
    time: datetime = NOON,
    page: int = 1,
    user: int | None = 1,
    **columns,
) -> dict:
    """Build a raw action row. Its ``date`` is derived from ``time`` unless overridden in ``columns``."""
    time_fields = {
        "date": time.date().isoformat(),
        "action_time": time.isoformat(" ", "seconds"),
    }
    return {
        **time_fields,
        "session_id": session,
        "page_id": page,
        "user_id": user,
        "city_id": 1,
        **columns,
    }


def make_visit(
    session: str, pages: Iterable[int], start: datetime = NOON, **columns
) -> list[dict]:
    """Build one action per page, spaced one second apart."""
    return [
        make_action(session, start + timedelta(seconds=step), page, **columns)
        for step, page in enumerate(pages)
    ]


def user(user_id: int, age: int | None = 30, **columns) -> dict:
    return {"user_id": user_id, "age": age, **columns}


def message(line: str | None, arrival: datetime = NOON) -> dict:
    return {"message_id": next(_message_ids), "arrival_time": arrival, "log_line": line}


def click(
    time: datetime = NOON,
    user=1,
    ad=1,
    place: str = "north alton",
    arrival: datetime | None = None,
) -> dict:
    """Build an ad log message for one click. ``arrival`` defaults to the click time."""
    epoch_ms = (time.replace(tzinfo=UTC) - datetime.fromtimestamp(0, UTC)) // timedelta(
        milliseconds=1
    )
    return message(f"{epoch_ms:013d} {place} {user} {ad}", arrival or time)


def clicks(
    count: int, start: datetime = NOON, every: float = 1, **fields
) -> list[dict]:
    return [
        click(start + timedelta(seconds=step * every), **fields)
        for step in range(count)
    ]


def write_tables(
    output_dir: Path, tables: Mapping[str, list[dict]], on_top_of: str | None = None
) -> str:
    """Write every input table with the given rows, preceded by those in the ``on_top_of`` directory if provided."""
    for name, columns in SCHEMAS.items():
        base_rows = (
            pq.read_table(Path(on_top_of, f"{name}.parquet")).to_pylist()
            if on_top_of
            else []
        )
        write_rows(
            output_dir / f"{name}.parquet", columns, base_rows + tables.get(name, [])
        )
    return str(output_dir)


def split_logs(source_dir: str, output_dir: Path, n_files: int) -> str:
    """Copy the input tables, shuffling the action and ad logs and splitting each into ``n_files`` files."""
    for name, columns in SCHEMAS.items():
        path = output_dir / f"{name}.parquet"
        rows = pq.read_table(Path(source_dir, f"{name}.parquet")).to_pylist()
        if name in (ACTIONS, AD_LOG):
            random.Random(0).shuffle(rows)
            for part in range(n_files):
                write_rows(path / f"{part}.parquet", columns, rows[part::n_files])
        else:
            write_rows(path, columns, rows)
    return str(output_dir)


def write_rows(path: Path, columns: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _to_arrow_schema(columns)), path)


def create_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, interpreting timestamps as UTC."""
    schema = _to_arrow_schema(columns, timestamp=pa.timestamp("us", "UTC"))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def _to_arrow_schema(columns: str, **overrides: pa.DataType) -> pa.Schema:
    types = ARROW_TYPES | overrides
    return pa.schema(
        [
            (name, types[type_name])
            for name, type_name in map(str.split, columns.split(", "))
        ]
    )
