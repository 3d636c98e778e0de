"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirehouse.plans import backups, database, ingest, models, quality, reports, streams

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (ingest, backups, database, reports, quality, models, streams)


def discover_plans() -> dict[str, Plan]:
    """Map names to plan module functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
