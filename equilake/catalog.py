"""Report discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from equilake import analytics, models, plans, quality, steps
from equilake.plans import replay_reports

Report = Callable[..., DataFrame]


def _is_report(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        param.name for param in parameters if param.default is inspect.Parameter.empty
    ]
    has_report_signature = required in (
        ["spark", "feed_dir"],
        ["spark", "feed_dir", "as_of"],
    )
    return has_report_signature and not function.__name__.startswith("_")


def discover_reports() -> dict[str, Report]:
    """Map names to public functions requiring ``spark``, ``feed_dir`` and optionally ``as_of``."""
    reports = {}
    for package in (plans, quality, analytics, models, steps):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            if module is replay_reports:
                continue
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_report(function):
                    reports[name] = function
    return reports


def get_required_date_params(report: Report) -> list[str]:
    """Return a report's date parameter names, excluding optional bounds that default to None."""
    parameters = inspect.signature(report).parameters
    date_params = (
        parameters[name] for name in ("earlier", "as_of") if name in parameters
    )
    return [param.name for param in date_params if param.default is not None]


def summary(report: Report) -> str:
    """Return the first line of a report's docstring."""
    return inspect.getdoc(report).splitlines()[0]
