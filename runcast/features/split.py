"""Split jobs into a training set and a one-day holdout, and assign them to model segments by queue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, explode, lit, when

from runcast.functions.times import calendar_day
from runcast.operators.frames import fill_missing_groups

TRAIN, TEST = "train", "test"
SHORT = "shortq"
MEDIUM = "mediumq"
BATCH = "batchq"
SEGMENTS = (SHORT, MEDIUM, BATCH)
ALL_SEGMENTS = "all"


def segment() -> Column:
    """Map a queue to its segment. The short and medium queues have their own; all others map to batch."""
    return when(col("queue_name").isin(SHORT, MEDIUM), col("queue_name")).otherwise(
        BATCH
    )


def explode_segments(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its own segment and once for ``all``."""
    return df.withColumn("segment", explode(array("segment", lit(ALL_SEGMENTS))))


def latest_start_dates(jobs: DataFrame, limit: int) -> list[date]:
    """Return up to ``limit`` distinct GMT start dates, latest first."""
    start_dates = (
        jobs.select(calendar_day("start_time_gmt").alias("day")).dropna().distinct()
    )
    return [row.day for row in start_dates.orderBy(desc("day")).take(limit)]


def latest_start_date(jobs: DataFrame) -> date | None:
    """Return the latest GMT start date, or None if no job has one."""
    return jobs.agg(F.max(calendar_day("start_time_gmt"))).first()[0]


def split_by_date(jobs: DataFrame, split_date: date | None) -> DataFrame:
    """Return one row per job and ``split`` it belongs to, with ``split_date`` and ``segment`` columns.

    Training jobs finished before the split date, so their runtimes were known by then. Test jobs started on that date.
    """
    split_labels = [
        when(condition, name)
        for name, condition in _split_conditions(split_date).items()
    ]
    segmented = jobs.withColumns(
        {"split_date": lit(split_date).cast("date"), "segment": segment()}
    )
    return segmented.withColumn("split", explode(array(*split_labels))).filter(
        "split IS NOT NULL"
    )


def select_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def select_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == TEST)


def count_splits(jobs: DataFrame, split_date: date | None) -> DataFrame:
    """Count the jobs in the training split, the test split and neither, per segment and overall."""
    conditions = _split_conditions(split_date)
    counts = (
        explode_segments(jobs.withColumn("segment", segment()))
        .groupBy("segment")
        .agg(
            count("*").alias("n_jobs"),
            count_if(conditions[TRAIN]).alias("n_train"),
            count_if(conditions[TEST]).alias("n_test"),
            count_if(~(conditions[TRAIN] | conditions[TEST]).eqNullSafe(True)).alias(
                "n_neither"
            ),
        )
    )
    count_columns = counts.columns[1:]
    return fill_missing_groups(
        counts, "segment", [*SEGMENTS, ALL_SEGMENTS], count_columns
    ).select(
        "segment", lit(split_date).cast("date").alias("split_date"), *count_columns
    )


def _split_conditions(split_date: date | None) -> dict[str, Column]:
    cutoff = lit(split_date).cast("date")
    return {
        TRAIN: calendar_day("finish_time_gmt") < cutoff,
        TEST: calendar_day("start_time_gmt") == cutoff,
    }
