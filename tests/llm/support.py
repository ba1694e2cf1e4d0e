"""Test data and helpers for the text operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridtide.sql_definitions import get_sql_definition

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "\x00 😀 ÄÖ ﻿▁ \x1c"]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions, using sequential IDs from 0 by default."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def collect_sorted_by_id(rows: DataFrame) -> list[dict]:
    return rows.toArrow().sort_by("doc_id").to_pylist()


def read_sample_column(input_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{input_dir}/{table}.parquet")[column].to_pylist()


def run_sql_definition(input_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the corpus tables in the input directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )
        return connection.sql(get_sql_definition(name)).to_arrow_table()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random words interleaved with English stop words. Different seeds produce no shared passages."""
    rng = random.Random(seed)
    words = (
        (
            rng.choice(["the", "of", "and", "with"])
            if n % 4 == 0
            else "".join(rng.choices("ghilmnorstu", k=6))
        )
        for n in range(n_words)
    )
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
