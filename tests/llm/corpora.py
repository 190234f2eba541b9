"""Small test corpora and reference implementations of the operators. All text here is synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail import sql
from tests.builders import create_df
from tests.comparison import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    " Leading and  trailing \n\n space ",
    "no break em\u0085next　wide   \x1c\x1f sep line",
    "ÀÉÎ straße İstanbul 数据 🙂🙂 é \x00 nul",
    "it's they'll I'M 3.14, 1,000!? <|endoftext|>  <|endoftext|>x a  b   \n c.\nD ",
    "x" * 30_000,
]
# Input column names that collide with the operators' intermediate and output columns, plus one containing a dot.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "doc",
        "variant",
        "key",
        "node",
        "size",
        "spans",
        "start",
        "bucket",
        "range",
        "copy",
        "cut",
        "part",
    ),
    *(
        "N_WORDS",
        "kept",
        "shard",
        "slot",
        "findings",
        "token_ids",
        "leader",
        "quality",
        "component_id",
        "a.b",
    ),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows with at most three partitions.

    Each column in `CONFLICTING_COLUMN_NAMES` is added with its own name as the value.
    """
    df = create_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def make_random_text(
    rng: random.Random, n_words: int, vocabulary: int = 100_000
) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    path = Path(os.environ["TEST_DATA_DIR"], f"sf{scale}", f"{table}.parquet")
    return collect_rows(pq.read_table(path, columns=list(columns)))


def run_statement(data_dir: str, name: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(sql.build_statement(name)).fetchall()


def deduplicate_windows(texts: Iterable[str | None], window: int) -> list[list[str]]:
    """Return the words of each text, excluding those covered by a window already seen earlier in the corpus."""
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def label_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
