"""Helpers for logging short summaries to the ``runcast`` logger while a job runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from runcast.operators.frames import create_literal_df

LOGGER = logging.getLogger("runcast")


def log_summary(title: str, summary: DataFrame) -> DataFrame:
    """Collect and log a small, fixed-size summary, and return it as a literal DataFrame to avoid recomputation."""
    records = [row.asDict() for row in summary.collect()]
    for record in records:
        LOGGER.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in record.items()),
        )
    return create_literal_df(
        summary.sparkSession,
        records,
        ", ".join(f"{name} {dtype}" for name, dtype in summary.dtypes),
    )
