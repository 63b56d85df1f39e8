"""Test that every report, job and stream with a reference SQL query matches that query's result."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from orderlens.catalog import entry_points
from tests.event_log import recorded
from tests.support import (
    as_if_large,
    assert_distributed,
    assert_same_rows,
    connect_duckdb,
)


def _get_sql_statement(entry_point: Callable) -> str | None:
    module_name = f"{entry_point.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), entry_point.__name__.upper(), None
        )
    return None


ENTRY_POINTS_WITH_SQL = {
    name: function
    for name, function in entry_points().items()
    if _get_sql_statement(function)
}


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def outcomes(request, spark, tmp_path_factory):
    """Run the selected entry points concurrently on one dataset, forcing large-data code paths for `messy_dir`."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_names = [
        case["name"]
        for case in cases
        if case["outcomes"] == request.param and "name" in case
    ]

    def run_entry_point(name: str):
        spark.sparkContext.setJobDescription(name)
        return ENTRY_POINTS_WITH_SQL[name](spark, data_dir).toArrow()

    with (
        as_if_large(spark) if request.param == "messy_dir" else nullcontext(),
        recorded(spark, tmp_path_factory.mktemp("events")) as activity,
        ThreadPoolExecutor(max_workers=6) as pool,
    ):
        futures = {name: pool.submit(run_entry_point, name) for name in selected_names}
    return futures, connect_duckdb(data_dir), activity


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_result_matches_reference_sql(outcomes, name):
    futures, connection, _ = outcomes
    assert_same_rows(
        futures[name].result(),
        connection.sql(_get_sql_statement(ENTRY_POINTS_WITH_SQL[name])),
    )


def test_every_executed_plan_is_distributed(outcomes):
    futures, _, activity = outcomes
    assert futures.keys() <= activity.operators.keys()
    assert_distributed(activity.operators)
