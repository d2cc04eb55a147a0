"""Dependency graph of the pipeline steps from raw tables to model input."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import wraps
from typing import Any, Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from runcast.concurrency import computed_once, map_concurrently, run_concurrently
from runcast.features import aliases, history, new_runs, projects, table, tools, users
from runcast.features.jobs import (
    aggregate_runs_by_job,
    deduplicate_and_partition_runs,
    is_hot_job,
    with_run_details,
)
from runcast.features.runs import RUN_DETAIL_COLUMNS, select_eligible
from runcast.features.split import (
    select_test_rows,
    latest_start_date,
    latest_start_dates,
    split_by_date,
    select_train_rows,
)
from runcast.keywords.mining import (
    KeywordMiner,
    invert_dictionary,
    job_text,
    select_labelled_jobs,
)
from runcast.keywords.tagger import KeywordTagger
from runcast.models.inputs import FEATURES, prepare_features
from runcast.operators.lookup import lookup_join
from runcast.settings import DEFAULTS, Settings
from runcast.sources.scratch import ScratchFolder, stage
from runcast.sources.tables import Inputs, Tables

SPLIT_DETAILS = ("queue_name", "start_time_gmt", "finish_time_gmt")
KEYWORD_DETAILS = (*SPLIT_DETAILS, "job_cmd", "job_name")
MODEL_INPUT_COLUMNS = (
    "split",
    "row_sha2",
    "segment",
    *FEATURES.names,
    "target_runtime",
    "log_target",
)
MODEL_ROW_COLUMNS = (
    *MODEL_INPUT_COLUMNS,
    "prior_average",
    "submit_time_gmt",
    "start_time_gmt",
    "finish_time_gmt",
)

Result = TypeVar("Result")


def model_details(settings: Settings) -> list[str]:
    """Return the run detail columns required to build `Holdout.model_rows`."""
    unused_columns = {"sub_str", "job_mem_usage"} | (
        set() if settings.keywords.use_job_name else {"job_name"}
    )
    return [name for name in RUN_DETAIL_COLUMNS if name not in unused_columns]


def _with_scratch_folder(method: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a method so that it stages tables in its instance's scratch folder."""

    @wraps(method)
    def wrapper(instance: Study | Holdout, *args: Any) -> Result:
        with instance.scratch.in_use():
            return method(instance, *args)

    return wrapper


class Study:
    """The tables derived from one data folder with one set of settings.

    Tables are built lazily on first access. Those shared by several downstream steps are staged, so the run log
    is aggregated only once regardless of how many results are requested. Staged tables are written to the study's
    scratch folder, which is deleted by `close` or on exiting a ``with`` block.

    ``details`` lists the columns that each job takes from its longest run. Spark cannot push column pruning through
    the aggregation, so passing only the required columns avoids reading and shuffling the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: Inputs,
        settings: Settings = DEFAULTS,
        details: Sequence[str] = RUN_DETAIL_COLUMNS,
    ) -> None:
        self.spark = spark
        self.tables = Tables(spark, data)
        self.settings = settings
        self.details = details
        self.scratch = ScratchFolder(spark)

    def close(self) -> None:
        """Delete the staged tables, invalidating any DataFrames obtained from this study."""
        self.scratch.close()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    @computed_once
    def runs(self) -> DataFrame:
        """The raw run log."""
        return self.tables.read("job_runs")

    @computed_once
    def eligible_runs(self) -> DataFrame:
        """The run log filtered to finished batch runs."""
        return select_eligible(self.runs, self.settings.runs)

    @computed_once
    def alias_map(self) -> DataFrame:
        """The mapping from every known alias to its project."""
        return aliases.build_alias_map(
            self.tables.read("project_aliases"), self.tables.read("project_registry")
        )

    @computed_once
    def active_aliases(self) -> DataFrame:
        """The aliases of projects referenced by id on the discovery days."""
        run_settings = self.settings.runs
        return aliases.find_active_aliases(
            self.alias_map,
            select_eligible(self.runs, run_settings, run_settings.discovery_days),
        )

    @computed_once
    @_with_scratch_folder
    def routes(self) -> DataFrame:
        """The staged lookup table from active aliases to projects."""
        return stage(
            aliases.build_project_lookup(self.alias_map, self.active_aliases), "routes"
        )

    @computed_once
    @_with_scratch_folder
    def resolved_runs(self) -> DataFrame:
        """The eligible runs with resolved projects, deduplicated to one row per run and project."""
        return aliases.resolve_projects(self.eligible_runs, self.routes)

    @computed_once
    def jobs(self) -> DataFrame:
        """One row per job, with the selected detail columns from its longest run."""
        return with_run_details(self._collapsed, self.eligible_runs, self.details)

    @computed_once
    def jobs_with_tools(self) -> DataFrame:
        """`jobs` with their logged tools."""
        return with_run_details(
            tools.with_tools(self._collapsed, self.tool_sets),
            self.eligible_runs,
            self.details,
        )

    @computed_once
    def _collapsed(self) -> DataFrame:
        """Runs aggregated by job. Details are joined later if they include ``job_cmd``, whose length is unbounded."""
        return aggregate_runs_by_job(
            self.resolved_runs, () if "job_cmd" in self.details else self.details
        )

    @computed_once
    def mapped_milestones(self) -> DataFrame:
        """Published plan items mapped to project stages."""
        return projects.map_stages(
            self.tables.read("project_plan"), self.tables.read("milestone_map")
        )

    @computed_once
    def timeline(self) -> DataFrame:
        """Each project's stages by forecast date."""
        return projects.build_timeline(
            projects.deduplicate_stages(self.mapped_milestones)
        )

    @computed_once
    def published_projects(self) -> DataFrame:
        """The attributes of published projects outside the excluded product groups."""
        return projects.select_published(
            self.tables.read("projects"), self.settings.excluded_product_groups
        )

    @computed_once
    def profiles(self) -> DataFrame:
        """Each current user's directory record and skills."""
        return users.build_current_profiles(
            self.tables.read("user_snapshots"), self.tables.read("user_allocations")
        )

    @computed_once
    def tool_sets(self) -> DataFrame:
        """The tools and vendors logged per job."""
        return tools.build_tool_sets(
            tools.select_tool_usage(
                self.tables.read("tool_usage"), self.settings.usage_months
            )
        )

    @_with_scratch_folder
    def averages(self, jobs: DataFrame) -> DataFrame:
        """Compute daily mean runtimes for the given jobs, with moving and prior averages."""
        history_days = self.settings.history_days
        return history.with_prior_average(
            history.with_moving_average(
                history.compute_daily_means(jobs), history_days
            ),
            history_days,
        )

    @_with_scratch_folder
    def project_days(self, jobs: DataFrame) -> DataFrame:
        """Build and stage the project features for each project and start date in the given jobs."""
        return stage(
            projects.build_project_day_features(
                jobs, self.timeline, self.published_projects
            ),
            "project-days",
        )

    @_with_scratch_folder
    def user_days(self, jobs: DataFrame) -> DataFrame:
        """Build the user features for each project, user and start date in the given jobs."""
        owner_profiles = stage(
            users.filter_to_job_owners(self.profiles, jobs), "profiles"
        )
        return table.build_user_day_features(self.averages(jobs), owner_profiles)

    @computed_once
    @_with_scratch_folder
    def tooled_jobs(self) -> DataFrame:
        """The staged equivalent of `jobs_with_tools`.

        To handle skew, hot job keys are detected first, and only their runs go through multi-stage aggregation. All
        other runs use a single shuffle for deduplication, aggregation and the join to their tools.
        """
        runs = self.eligible_runs
        is_hot, project_lookup = run_concurrently(
            self.spark, lambda: is_hot_job(runs), lambda: self.routes
        )

        def aggregate_with_tools(
            resolved_runs: DataFrame, job_filter: Column
        ) -> DataFrame:
            return tools.with_tools(
                aggregate_runs_by_job(resolved_runs, self.details),
                self.tool_sets.filter(job_filter),
            )

        regular_jobs = aggregate_with_tools(
            deduplicate_and_partition_runs(
                aliases.assign_projects(runs.filter(~is_hot), project_lookup)
            ),
            ~is_hot,
        )
        hot_jobs = aggregate_with_tools(
            aliases.resolve_projects(runs.filter(is_hot), project_lookup), is_hot
        )
        return stage(regular_jobs.unionByName(hot_jobs), "jobs")

    @computed_once
    @_with_scratch_folder
    def day_features(self) -> DataFrame:
        """The staged user and project features for each project, user and start date in the jobs."""
        jobs = self.tooled_jobs
        user_features, project_features = run_concurrently(
            self.spark, lambda: self.user_days(jobs), lambda: self.project_days(jobs)
        )
        return stage(
            table.with_project_features(
                user_features, project_features, spread_by="user_name"
            ),
            "day-features",
        )

    @computed_once
    def featured_jobs(self) -> DataFrame:
        """Every job with all its features, before outliers are dropped and defaults filled."""
        return table.with_day_features(self.tooled_jobs, self.day_features)

    @computed_once
    def feature_table(self) -> DataFrame:
        """The cleaned features of every job."""
        return self.clean(self.featured_jobs).select(*table.ALL_FEATURES)

    @computed_once
    @_with_scratch_folder
    def new_runs(self) -> DataFrame:
        """Runs logged after the configured log days, with all features except tools and without target leakage."""
        runs = stage(
            new_runs.select_new_runs(self.runs, self.routes, self.settings.runs),
            "new-runs",
        )
        runs_with_history = new_runs.with_known_history(
            runs, self.tooled_jobs, self.averages(self.tooled_jobs)
        )
        skills = stage(
            users.filter_to_job_owners(self.profiles, runs).select(
                "user_name", "user_skills"
            ),
            "skills",
        )
        runs_with_skills = stage(
            lookup_join(runs_with_history, skills, ["user_name"], count_keys_in=runs),
            "new-runs",
        )
        return prepare_features(
            table.fill_defaults(
                table.with_project_features(runs_with_skills, self.project_days(runs))
            )
        )

    def clean(self, jobs: DataFrame) -> DataFrame:
        """Drop runtime outliers from the given jobs and fill missing values with defaults."""
        return table.fill_defaults(
            table.drop_outliers(jobs, self.settings.max_runtime_seconds)
        )

    @computed_once
    def holdout(self) -> Holdout:
        """The train/test split at the latest job start date. Both sets are empty if there is no start date."""
        return Holdout(self, latest_start_date(self.clean(self.tooled_jobs)))

    def holdouts(self, n_splits: int) -> list[Holdout]:
        """Return a train/test split for each of the ``n_splits`` latest job start dates, latest first."""
        return [
            Holdout(self, split_date)
            for split_date in latest_start_dates(self.clean(self.tooled_jobs), n_splits)
        ]

    @_with_scratch_folder
    def model_rows(self, holdouts: Sequence[Holdout]) -> list[DataFrame]:
        """Build `Holdout.model_rows` for several holdouts using one join and one staged table.

        The inferred tools are the only feature that depends on the split date, so each holdout has its own tool column.
        """
        day_features, _ = run_concurrently(
            self.spark,
            lambda: self.day_features,
            lambda: map_concurrently(
                self.spark, lambda holdout: holdout.tagger, holdouts
            ),
        )
        holdouts_by_column = {
            f"_tools_{index}": holdout for index, holdout in enumerate(holdouts)
        }
        jobs = self.tooled_jobs
        for name, holdout in holdouts_by_column.items():
            jobs = (
                holdout.tag(jobs)
                .drop("inferred_tools")
                .withColumnRenamed("tool_extracted", name)
            )
        prepared = prepare_features(
            self.clean(
                table.with_day_features(
                    jobs, day_features, count_keys_in=self.tooled_jobs
                )
            )
        )
        shared_columns = [
            name for name in prepared.columns if name in MODEL_ROW_COLUMNS
        ]
        staged = stage(
            prepared.select(*shared_columns, *holdouts_by_column), "model-rows"
        )
        return [
            split_by_date(
                staged.withColumnRenamed(name, "tool_extracted"), holdout.split_date
            ).select(*MODEL_ROW_COLUMNS)
            for name, holdout in holdouts_by_column.items()
        ]


class Holdout:
    """A date-based train/test split of a study's jobs, with the artifacts fitted on the training set."""

    def __init__(self, study: Study, split_date: date | None) -> None:
        self.study = study
        self.split_date = split_date
        self.scratch = study.scratch
        self.text = job_text(study.settings.keywords)

    @computed_once
    def jobs(self) -> DataFrame:
        """The cleaned train and test jobs, without project and user features."""
        return split_by_date(self.study.clean(self.study.tooled_jobs), self.split_date)

    @computed_once
    def labelled(self) -> DataFrame:
        """The subset of `jobs` with logged tools, including ``text`` and ``tools`` columns."""
        return select_labelled_jobs(self.jobs).withColumn("text", self.text)

    @computed_once
    @_with_scratch_folder
    def miner(self) -> KeywordMiner:
        """The keyword miner for the labelled training jobs."""
        return KeywordMiner(
            select_train_rows(self.labelled), self.study.settings.keywords
        )

    @computed_once
    @_with_scratch_folder
    def tagger(self) -> KeywordTagger:
        """The tagger built from the mined keyword dictionary."""
        return KeywordTagger(
            stage(invert_dictionary(self.miner.dictionary), "keywords")
        )

    @_with_scratch_folder
    def tag(self, jobs: DataFrame) -> DataFrame:
        """Add the inferred tools to the given jobs."""
        return self.tagger.tag(jobs, self.text)

    @computed_once
    def untagged(self) -> DataFrame:
        """The train and test jobs with every model input column except the inferred tools."""
        return prepare_features(
            split_by_date(self.study.clean(self.study.featured_jobs), self.split_date)
        )

    @computed_once
    @_with_scratch_folder
    def prepared(self) -> DataFrame:
        """`untagged` with the inferred tools. The features and the keyword dictionary are built concurrently.

        Jobs are tagged before the feature join to avoid carrying the command text through it.
        """
        study = self.study
        day_features, _ = run_concurrently(
            study.spark, lambda: study.day_features, lambda: self.tagger
        )
        jobs_with_features = table.with_day_features(
            self.tag(study.tooled_jobs), day_features, count_keys_in=study.tooled_jobs
        )
        return prepare_features(
            split_by_date(study.clean(jobs_with_features), self.split_date)
        )

    @computed_once
    @_with_scratch_folder
    def model_rows(self) -> DataFrame:
        """The staged projection of `prepared` to the columns needed for training and scoring."""
        return stage(self.prepared.select(*MODEL_ROW_COLUMNS), "model-rows")

    @property
    def train(self) -> DataFrame:
        """The training set's `model_rows`."""
        return select_train_rows(self.model_rows)

    @property
    def test(self) -> DataFrame:
        """The test set's `model_rows`."""
        return select_test_rows(self.model_rows)
