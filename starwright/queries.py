"""Registry of raw zone queries by name: every public function in the modules below that takes ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starwright.analytics import (
    artists,
    climate,
    engagement,
    estimates,
    listening,
    matching,
    visitors,
)
from starwright.models import churn, climates, stays, tastes
from starwright.plans.history import queries as history
from starwright.plans.star import queries as star
from starwright.plans.travel import queries as travel
from starwright.quality import queries as quality
from starwright.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_ETL_MODULES = (star, history, travel, streaming, quality)
_REPORT_MODULES = (
    listening,
    engagement,
    matching,
    artists,
    visitors,
    climate,
    estimates,
)
_MODEL_MODULES = (tastes, churn, stays, climates)

QUERIES: dict[str, Query] = {
    name: function
    for module in (*_ETL_MODULES, *_REPORT_MODULES, *_MODEL_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
