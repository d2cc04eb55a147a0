"""Queries that mine the keyword dictionary, tag jobs with it and evaluate the tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcast.features.split import select_test_rows, select_train_rows
from runcast.functions.text import as_category
from runcast.keywords import mining, quality, vocabulary
from runcast.plans.study import KEYWORD_DETAILS, Holdout, Study
from runcast.settings import DEFAULTS, Settings
from runcast.sources.tables import Inputs


def command_word_counts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count each word's occurrences in the logged command lines and the runs that contain it."""
    return vocabulary.count_words(Study(spark, data).runs)


def approx_frequent_words(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return approximate counts for words that make up roughly 0.1% or more of all command words."""
    return vocabulary.sketch_frequent_words(Study(spark, data).runs)


def labelled_jobs(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the training jobs that have logged tools, with the tool names as a normalised label set."""
    labelled = select_train_rows(_build_holdout(spark, data, settings).labelled)
    return labelled.select(
        "row_sha2", "job_cmd", "tools", as_category("tools").alias("tool_list")
    )


def labelled_commands(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count training jobs per distinct command and label set; this is the only input to keyword mining."""
    return _build_holdout(spark, data, settings).miner.commands.withColumnRenamed(
        "text", "job_cmd"
    )


def frequent_tools(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the tools used by enough training jobs to qualify for keyword mining."""
    return _build_holdout(spark, data, settings).miner.frequent_tools


def candidate_keywords(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most common command words in each frequent tool's training jobs."""
    return _build_holdout(spark, data, settings).miner.candidates


def keyword_precision(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each candidate keyword's precision for its tool and whether it meets the acceptance threshold."""
    return _build_holdout(spark, data, settings).miner.precision


def keyword_dictionary(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each frequent tool's keywords: the accepted candidates and the tool name."""
    return _build_holdout(spark, data, settings).miner.dictionary.select(
        "tool", "keyword", "mined"
    )


def member_keyword_dictionary(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dictionary mined using exact tool set membership, with each mined keyword's precision."""
    holdout = _build_holdout(
        spark, data, settings.changed(keywords={"match": "member"})
    )
    return holdout.miner.dictionary.select("tool", "keyword", "tool_share")


def keyword_owners(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each keyword's assigned tool and all of its candidate tools."""
    return mining.invert_dictionary(
        _build_holdout(spark, data, settings).miner.dictionary
    )


def tagged_jobs(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tag each train and test job with the tools inferred from its command using the training dictionary."""
    holdout = _build_holdout(spark, data, settings)
    return holdout.tag(holdout.jobs).select(
        "split", "row_sha2", "job_description", "user_name", "tool_extracted"
    )


def tags_with_job_name(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mine keywords and tag jobs using both command and job name, to detect tools run by wrapper scripts."""
    job_name_settings = settings.changed(keywords={"use_job_name": True})
    return tagged_jobs(spark, data, job_name_settings).select(
        "split", "row_sha2", "tool_extracted"
    )


def tagger_quality(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the tagger's precision and recall per tool on held-out jobs with logged tools."""
    holdout = _build_holdout(spark, data, settings)
    return quality.score_tags(holdout.tag(select_test_rows(holdout.labelled)))


def missed_tool_words(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most common command words in the tagger's held-out false negatives, as potential new keywords."""
    holdout = _build_holdout(spark, data, settings)
    return quality.find_missed_words(holdout.tag(select_test_rows(holdout.labelled)))


def keyword_threshold_sweep(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sweep the precision threshold to show the trade-off between tag coverage and exact matches on held-out jobs."""
    holdout = _build_holdout(spark, data, settings)
    return quality.sweep_thresholds(holdout.miner, select_test_rows(holdout.labelled))


def _build_holdout(spark: SparkSession, data: Inputs, settings: Settings) -> Holdout:
    return Study(spark, data, settings, KEYWORD_DETAILS).holdout
