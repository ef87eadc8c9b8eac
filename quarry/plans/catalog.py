"""Every job by name, for the command line and for tests.

A job is a public function of a plan module that takes ``(spark, tables_dir)`` first.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import articles, clicks, learning, passengers, postings, streams, survey

Query = Callable[[SparkSession, str], DataFrame]


def _jobs(module: ModuleType) -> dict[str, Query]:
    own = {n: f for n, f in vars(module).items() if inspect.isfunction(f) and f.__module__ == module.__name__}
    takes = {n: list(inspect.signature(f).parameters)[:2] for n, f in own.items() if not n.startswith("_")}
    return {n: own[n] for n, first in takes.items() if first == ["spark", "tables_dir"]}


QUERIES: dict[str, Query] = {
    name: job for module in (clicks, articles, postings, survey, learning, passengers, streams) for name, job in _jobs(module).items()
}
