"""Helpers for reading corpus tables and locating vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `conversations`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, name)
