"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import hashlib
import random
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "é",
    "\x00",
    "日本語 テキスト 🙂🙂",
    "it's  I'LL\r\n\n x ",
    "a" * 5000,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "doc id version places cut size pool score kept rule rank".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to test name collisions."""
    df = create_local_df(spark, list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "vec_id long, embedding array<float>")


def read_column_mapping(
    data_dir: str, table_name: str, key_col: str, value_col: str
) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
