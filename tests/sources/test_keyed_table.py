"""Upserts replace all rows for a key, are idempotent per version, and commit atomically."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.session import create_local_df
from orderlens.sources.keyed_table import KeyedTable
from tests.event_log import recorded
from tests.support import collect_sorted_rows

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(
        spark, str(tmp_path), ["key"], StructType.fromDDL(SCHEMA), max_changes=3
    )
    assert table.read().isEmpty()
    _upsert(table, [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")])
    return table


def _upsert(table: KeyedTable, rows, version=None) -> bool:
    return table.upsert(create_local_df(table.spark, rows, SCHEMA), version)


def test_upsert_replaces_all_rows_for_matching_keys(table):
    _upsert(table, [(1, "n"), (3, "e"), (3, "f"), (None, "g")])
    assert collect_sorted_rows(table.read()) == [
        (None, "g"),
        (1, "n"),
        (2, "c"),
        (2, "c"),
        (3, "e"),
        (3, "f"),
    ]


def test_upsert_is_idempotent_per_version(table):
    assert _upsert(table, [(1, "first")], version=4)
    assert not _upsert(table, [(1, "replayed")], version=4)
    assert collect_sorted_rows(table.read().where("key = 1")) == [(1, "first")]


def test_failed_upsert_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_rows(table.read())
    failing_value = F.when(F.col("id") < 3, "x").otherwise(F.raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(4)
            .select(F.col("id").cast("int"), failing_value)
            .toDF("key", "value")
        )
    assert collect_sorted_rows(table.read()) == rows_before
    _upsert(table, [(9, "z")])
    assert collect_sorted_rows(table.read()) == [*rows_before, (9, "z")]


def _bucket_folders(table: KeyedTable) -> set[Path]:
    return {
        path.relative_to(table.path) for path in Path(table.path).glob("*/*/_bucket=*")
    }


def test_compaction_rewrites_only_modified_bucket_and_deletes_superseded_files(table):
    folders_before = _bucket_folders(table)
    for i in range(7):
        _upsert(table, [(1, str(i))])
    new_folders = _bucket_folders(table) - folders_before
    (modified_bucket,) = {folder.name for folder in new_folders}
    assert folders_before - _bucket_folders(table) == {
        Path("snapshot/_version=0", modified_bucket)
    }
    assert (
        len(folders_before) > 1
        and Path("changes/_version=1", modified_bucket) not in new_folders
    )
    assert collect_sorted_rows(table.read()) == [
        (None, "d"),
        (1, "6"),
        (2, "c"),
        (2, "c"),
    ]
    assert sum(modified_bucket in path for path in table.read().inputFiles()) == 2


def test_compaction_preserves_folders_from_previous_writer(spark, table):
    folders_before = _bucket_folders(table)
    new_writer = KeyedTable(spark, table.path, table.keys, table.schema, max_changes=1)
    for value in "xyz":
        _upsert(new_writer, [(1, value)])
    assert folders_before <= _bucket_folders(new_writer)


def test_base_table_is_replaced_bucket_by_bucket(spark, tmp_path):
    rows = [(key, "old") for key in range(20)]
    base_df = create_local_df(spark, rows, SCHEMA)
    table = KeyedTable(
        spark, str(tmp_path), ["key"], base_df.schema, max_changes=2, base=base_df
    )
    for key, value in [(3, "a"), (3, "b"), (4, "c")]:
        rows[key] = key, value
        _upsert(table, [rows[key]])
        assert collect_sorted_rows(table.read()) == rows


def test_lookup_prunes_buckets_by_key(spark):
    table = KeyedTable.for_lookups(spark.range(5000).toDF("key"), ["key"])
    actual_df = table.near(create_local_df(spark, [(77,)], "key int"))
    assert collect_sorted_rows(actual_df) == [(77,)]
    assert len(actual_df.inputFiles()) == 1 < len(table.read().inputFiles())


def test_aggregate_is_stored_for_lookups_without_extra_shuffle(spark, tmp_path):
    counts_df = spark.range(5000).selectExpr("id * 7 AS key").groupBy("key").count()
    with recorded(spark, tmp_path / "events") as metrics:
        table = KeyedTable.for_lookups(counts_df, ["key"])
    assert metrics.shuffled_rows == table.read().count() == 5000
    assert len(table.read().inputFiles()) == table.buckets
