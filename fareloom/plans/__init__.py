"""Predefined queries that take a SparkSession and a data folder and return a DataFrame.

A plan runs an operator or job on the folder's tables with the default settings. Plans never
modify the data folder. Plans that write output use a new folder under ``spark.checkpoint.dir``
and return what they wrote; call the job directly to choose the output location.

Where a plan can be expressed in SQL, ``sql/<plan>.sql`` is an independent reference
implementation in the DuckDB dialect.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all plans (the public functions of this package's modules), keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}") for info in iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the available reference SQL by plan name. It reads views named after the tables."""
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in (files(__name__) / "sql").iterdir()
    }
