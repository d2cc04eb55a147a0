"""A stored table of job runtime labels, loaded incrementally by log day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    lit,
    struct,
    var_pop,
    zeroifnull,
)
from pyspark.sql.types import StructType

from runcast.features.jobs import JOB_KEY
from runcast.features.runs import deduplicate_runs, is_batch_work
from runcast.functions.times import filed_between
from runcast.loads.log_days import compute_day_fingerprints, cached_day_fingerprints
from runcast.reporting import LOGGER
from runcast.settings import RunRules, Settings
from runcast.sources.batch_table import KeyedTable
from runcast.sources.scratch import scratch_scope

# ``squares`` is the sum of squared deviations from ``mean``; both are 0 if every runtime is null.
_STORED_SCHEMA = """
    job_description string, user_name string,
    days array<struct<
        log_date date, n_runs long, n_timed long, mean double, squares double,
        longest struct<untimed boolean, shortness long, row_sha2 string>
    >>
"""


class JobTable:
    """Stores daily run statistics per job, so that each day can be added or replaced independently.

    The table records each day's fingerprint (log row count and checksum) at merge time. A day that was incomplete,
    or was corrected later, is therefore merged again. Days that are no longer in the log are left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RunRules,
        buckets: int = Settings.table_buckets,
    ) -> None:
        self.folder, self.rules = folder, rules
        schema = StructType.fromDDL(_STORED_SCHEMA)
        self._table = KeyedTable(
            spark, f"{folder}/job_days", schema, JOB_KEY, buckets=buckets
        )

    def applied_days(self) -> list[date]:
        """Return the days in the table, in the order in which they were first merged."""
        return list(self._applied_states())

    def catch_up(self, runs: DataFrame) -> None:
        """Merge every new or changed day of the full log, in date order."""
        self._merge_changed(
            runs, cached_day_fingerprints(runs, f"{self.folder}/log_files")
        )

    def apply_day(self, runs: DataFrame, day: date) -> None:
        """Upsert one day's jobs. This is a no-op if the day is unchanged."""
        self._merge_changed(
            runs, compute_day_fingerprints(runs.filter(filed_between(day, day)))
        )

    def read(self) -> DataFrame:
        """Return each job's run count, runtime mean and standard deviation, longest run, and first and last day."""

        def sum_over_days(term: str, zero: str) -> str:
            return f"aggregate(days, {zero}, (so_far, day) -> so_far + {term})"

        stored = self._table.read().filter("size(days) > 0")
        with_counts = stored.selectExpr(
            "*", f"{sum_over_days('day.n_timed', '0L')} AS n_timed"
        )
        with_mean = with_counts.selectExpr(
            "*",
            f"try_divide({sum_over_days('day.mean * day.n_timed', '0D')}, n_timed) AS mean",
        )
        sum_of_squares = sum_over_days(
            "day.squares + day.n_timed * pow(day.mean - mean, 2)", "0D"
        )
        return with_mean.selectExpr(
            *JOB_KEY,
            f"{sum_over_days('day.n_runs', '0L')} AS n_runs",
            "mean AS target_runtime",
            f"CASE WHEN n_timed > 1 THEN sqrt({sum_of_squares} / (n_timed - 1)) END AS STDEV_runtime",
            "array_min(days.longest).row_sha2 AS row_sha2",
            "-array_min(days.longest).shortness AS job_run_time",
            "array_min(days.log_date) AS first_log_date",
            "array_max(days.log_date) AS last_log_date",
        )

    def _applied_states(self) -> dict[date, str]:
        batch_name_parts = (name.split("_") for name in self._table.applied())
        return {
            date.fromisoformat(day): fingerprint
            for _, day, fingerprint in batch_name_parts
        }

    def _merge_changed(
        self, runs: DataFrame, fingerprints: Sequence[tuple[date, str]]
    ) -> None:
        applied = self._applied_states()
        for day, fingerprint in fingerprints:
            if applied.get(day) != fingerprint:
                with scratch_scope(runs.sparkSession):
                    self._merge(runs, day, fingerprint, replace=day in applied)

    def _merge(
        self, runs: DataFrame, day: date, fingerprint: str, replace: bool
    ) -> None:
        seconds = col("job_run_time")
        day_runs = deduplicate_runs(
            runs.filter(filed_between(day, day) & is_batch_work(self.rules))
        ).select(
            *JOB_KEY,
            seconds.alias("seconds"),
            struct(
                seconds.isNull().alias("untimed"),
                (-seconds).alias("shortness"),
                "row_sha2",
            ).alias("run"),
        )
        if replace:
            LOGGER.info("log day %s has changed and is merged again", day)
            # Include the day's existing job keys, since a correction may have removed all of a job's runs.
            existing_keys = (
                self._table.versions()
                .filter(array_contains("days.log_date", lit(day)))
                .select(*JOB_KEY)
            )
            day_runs = day_runs.unionByName(existing_keys, allowMissingColumns=True)
        summary = struct(
            lit(day).alias("log_date"),
            count("run").alias("n_runs"),
            count("seconds").alias("n_timed"),
            zeroifnull(avg("seconds")).alias("mean"),
            zeroifnull(var_pop("seconds") * count("seconds")).alias("squares"),
            F.min("run").alias("longest"),
        )
        other_days_expr = "filter(coalesce(stored.days, array()), day -> day.log_date != new.log_date)"
        days_expr = f"filter(array_append({other_days_expr}, new), day -> day.n_runs > 0) AS days"
        merged = self._table.summarise_beside_stored(day_runs, summary).selectExpr(
            *JOB_KEY, days_expr
        )
        self._table.write(f"{len(self._table.applied())}_{day}_{fingerprint}", merged)
