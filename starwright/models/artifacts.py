"""Shared helpers for model jobs: train/test splitting and saving a report alongside the model."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.sources.literals import literal_table

TEST_SPLIT_MODULUS = 5

_log = logging.getLogger(__name__)


def assign_split(entity_id: Column) -> Column:
    """Assign every fifth id to ``test`` and the rest to ``train``, so that assignments stay stable as data grows."""
    return F.when(entity_id % TEST_SPLIT_MODULUS == 0, "test").otherwise("train")


def save_report(metrics: DataFrame, output: str) -> None:
    """Log a single-row metrics report and write it to ``output/report``."""
    row = metrics.first()
    _log.info("%s: %s", output, row.asDict())
    literal_table(metrics.sparkSession, dict(metrics.dtypes), [row]).write.parquet(
        f"{output}/report", "overwrite"
    )
