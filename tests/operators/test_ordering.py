"""Distributed row positions and running totals match the equivalent window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.ordering import running_totals, with_position, with_previous
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("large_data_paths")


@pytest.fixture
def table(spark):
    group = F.expr("CASE WHEN id % 10 < 7 THEN 'big' WHEN id % 10 = 7 THEN 'small' END")
    value = F.expr("if(id % 2 = 0, 40, pmod(hash(id), 100))")
    return spark.range(1000, numPartitions=8).withColumns(
        {"group": group, "value": value}
    )


def test_positions_match_zero_based_row_number(table):
    ranked = with_position(table, [F.desc("value"), "id"])
    expected_position = F.row_number().over(Window.orderBy(F.desc("value"), "id")) - 1
    assert ranked.total == 1000
    assert collect_sorted_rows(ranked.rows, "id", "position") == collect_sorted_rows(
        table.select("id", expected_position)
    )


def test_skewed_sort_key_is_split_and_numbered_consecutively(table):
    ranked_df = with_position(table.select("value"), ["value"]).rows
    assert [
        value for _, value in collect_sorted_rows(ranked_df, "position", "value")
    ] == sorted(row.value for row in table.collect())
    assert collect_sorted_rows(ranked_df, "position") == [
        (position,) for position in range(1000)
    ]
    assert (
        ranked_df.where("value = 40").select(F.input_file_name()).distinct().count() > 1
    )


def test_with_position_handles_empty_input(table):
    ranked = with_position(table.limit(0), ["id"])
    assert (ranked.total, ranked.rows.count()) == (0, 0)


def test_with_previous_matches_lag_across_block_boundaries(table):
    actual_df = with_previous(table, ["value", "id"], ["id"], block_rows=7)
    expected_df = table.select("id", F.lag("id").over(Window.orderBy("value", "id")))
    assert collect_sorted_rows(actual_df, "id", "previous.id") == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals(table, by):
    actual_df = running_totals(table, [F.desc("id")], ["value"], by)
    window = Window.partitionBy(*by)
    sums = [
        F.sum("value").over(window.orderBy(F.desc("id"))),
        F.sum("value").over(window),
    ]
    expected_df = table.select("id", *sums)
    assert collect_sorted_rows(
        actual_df, "id", "running_value", "total_value"
    ) == collect_sorted_rows(expected_df)
