"""Registry of built-in queries by name. A query is a public function whose first parameters are (spark, data_dir)."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tickloom import analytics, models, plans, quality, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries() -> Iterator[tuple[str, Query]]:
    for package in (plans, quality, analytics, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and parameters[:2] == ["spark", "data_dir"]:
                    yield name, function


QUERIES = dict(_discover_queries())
