"""Discovery of report, job and stream entry points for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from orderlens import jobs, plans, streaming
from orderlens.plans import inputs


def _is_entry_point(function: Callable, module: ModuleType) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    is_public = (
        function.__module__ == module.__name__ and not function.__name__.startswith("_")
    )
    return is_public and module is not inputs and required == ["spark", "data_dir"]


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require only `spark` and `data_dir`, keyed by name."""
    modules = [
        importlib.import_module(info.name)
        for package in (plans, jobs, streaming)
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if _is_entry_point(function, module)
    }


def summary(function: Callable[..., DataFrame]) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
