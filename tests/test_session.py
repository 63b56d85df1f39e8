"""Test that intermediate tables are written to the checkpoint directory and only small ones are inlined in the plan."""

from types import SimpleNamespace

import pytest

from orderlens import session
from orderlens.sources import files


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = session.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_summary_over_row_limit_is_written_without_truncation(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_SUMMARY_ROWS", 10)
    small_df = session.materialize_summary(spark.range(10))
    large_df = session.materialize_summary(spark.range(50))
    assert (small_df.count(), large_df.count()) == (10, 50)
    assert not small_df.inputFiles() and large_df.inputFiles()


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert session.run_in_parallel(
        spark, spark.range(3).count, spark.range(1).count
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    outer_df = session.materialize(input_df)
    with session.scratch_scope() as retain:
        (inner_df,) = session.run_in_parallel(
            spark, lambda: session.materialize(input_df)
        )
        retained_df = retain(inner_df)
        inner_file = inner_df.inputFiles()[0]
    session.drop_materialized(input_df)
    assert not files.exists(spark, inner_file)
    assert [df.count() for df in (input_df, outer_df, retained_df)] == [3, 3, 3]
    assert spark.conf.get(session.SHUFFLE_CLEANUP) == "false"
