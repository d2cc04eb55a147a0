"""Incremental updates to the moving-average feature from resolved runs, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide
from pyspark.sql.types import StructType

from runcast.features.history import SERIES_KEY, USER_DAY_KEY, with_moving_average
from runcast.features.jobs import JOB_KEY, run_ranking_struct
from runcast.settings import Settings
from runcast.sources.batch_table import KeyedTable
from runcast.sources.scratch import stage

_JOB_SCHEMA = """
    job_description string, user_name string,
    run struct<
        untimed boolean, shortness long, row_sha2 string, unassigned boolean,
        project_name string, job_run_time long, start_time date
    >
"""
_DAY_SCHEMA = """
    project_name string, user_name string, start_time date,
    n_jobs long, n_timed long, seconds long, daily_mean double, moving_average double
"""
_TOTAL_COLUMNS = ("n_jobs", "n_timed", "seconds")


class MovingAverageTable:
    """Maintains two tables: the longest run per job, and totals and averages per project, user and day.

    A run only causes an update if it outranks its job's current longest run. A duplicate never does, so no
    deduplication state is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: int,
        buckets: int = Settings.table_buckets,
    ) -> None:
        self.days = days
        job_schema, day_schema = map(StructType.fromDDL, (_JOB_SCHEMA, _DAY_SCHEMA))
        self._jobs = KeyedTable(
            spark, f"{folder}/longest_runs", job_schema, JOB_KEY, buckets=buckets
        )
        self._daily = KeyedTable(
            spark,
            f"{folder}/averages",
            day_schema,
            USER_DAY_KEY,
            buckets=buckets,
            bucket_by=SERIES_KEY,
        )

    def update(self, resolved_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of resolved runs and recompute the affected series.

        The longest-run table is written last. If the job fails between the two writes, the replayed batch
        computes the same changes and only the missing write is applied.
        """
        if batch_id in self._jobs.applied():
            return
        runs = resolved_df.select(
            *JOB_KEY, run_ranking_struct(["start_time"]).alias("run")
        )
        joined = self._jobs.summarise_beside_stored(runs, F.min("run")).selectExpr(
            *JOB_KEY, "new", "stored.run AS old"
        )
        changes = stage(
            joined.filter("old IS NULL OR new < old"), "longest-run-changes"
        )
        self._daily.write(batch_id, self._changed_series(changes))
        self._jobs.write(batch_id, changes.selectExpr(*JOB_KEY, "new AS run"))

    def read(self) -> DataFrame:
        """Return the current job count, daily mean and moving average per project, user and day."""
        return (
            self._daily.read()
            .filter("n_jobs > 0")
            .select(*USER_DAY_KEY, "n_jobs", "daily_mean", "moving_average")
        )

    def _changed_series(self, changes: DataFrame) -> DataFrame:
        deltas = _daily_deltas(changes, "new", 1).unionByName(
            _daily_deltas(changes, "old", -1)
        )
        existing_df = self._daily.read_matching(
            stage(deltas.select(*SERIES_KEY).distinct(), "series"), SERIES_KEY
        )
        daily_df = (
            deltas.unionByName(existing_df.select(*USER_DAY_KEY, *_TOTAL_COLUMNS))
            .groupBy(*USER_DAY_KEY)
            .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
            .withColumns(
                {
                    "daily_mean": try_divide("seconds", "n_timed"),
                    "active": col("n_jobs") > 0,
                }
            )
        )
        # A day with no jobs left is kept as a tombstone to overwrite its old row, but is excluded from the series.
        return with_moving_average(daily_df, self.days, series=[*SERIES_KEY, "active"])


def _daily_deltas(changes: DataFrame, run_col: str, sign: int) -> DataFrame:
    """Return signed deltas to the daily totals for the old or new longest runs in ``run_col``."""
    runs = changes.filter(col(run_col).isNotNull()).select("user_name", f"{run_col}.*")
    return runs.selectExpr(
        *USER_DAY_KEY,
        f"{sign} AS n_jobs",
        f"if(untimed, 0, {sign}) AS n_timed",
        f"{sign} * coalesce(job_run_time, 0) AS seconds",
    )
