"""Keyword mining from labelled rows, each with a ``text`` and the list of ``tools`` the job ran."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    replace,
    transform,
    when,
)

from runcast.functions.aggregates import sorted_set
from runcast.functions.text import as_category, sorted_distinct, extract_words
from runcast.operators.containment import character_subset_join, substring_join
from runcast.operators.lookup import lookup_join
from runcast.operators.ranking import top_per_group
from runcast.settings import KeywordRules
from runcast.sources.scratch import stage


def job_text(rules: KeywordRules) -> Column:
    """Return the text column used for keyword mining and matching."""
    return (
        concat_ws("_", "job_cmd", "job_name") if rules.use_job_name else col("job_cmd")
    )


def select_labelled_jobs(jobs: DataFrame) -> DataFrame:
    """Filter to jobs with logged tools and add ``tools``: the sorted, distinct tool names with spaces removed."""
    tool_names = transform("tool", lambda name: replace(name, lit(" "), lit("")))
    return jobs.filter(col("tool").isNotNull()).withColumn(
        "tools", sorted_distinct(tool_names)
    )


class KeywordMiner:
    """Builds a keyword dictionary from labelled texts.

    Jobs are pre-aggregated by text and tools, so each distinct pair is tokenised and searched only once,
    regardless of the number of jobs and tools.
    """

    def __init__(self, labelled: DataFrame, rules: KeywordRules) -> None:
        self.labelled = labelled.select("text", "tools")
        self.rules = rules

    @cached_property
    def commands(self) -> DataFrame:
        """``(text, tools, n_jobs)`` for each distinct text and label set."""
        return stage(
            self.labelled.groupBy("text", "tools").agg(count("*").alias("n_jobs")),
            "commands",
        )

    @cached_property
    def frequent_tools(self) -> DataFrame:
        """``(tool, n_jobs)`` for tools used by more than ``min_jobs`` jobs."""
        usage = self._label_sets.select(explode("tools").alias("tool"), "n_jobs")
        return (
            usage.groupBy("tool")
            .agg(F.sum("n_jobs").alias("n_jobs"))
            .filter(col("n_jobs") > self.rules.min_jobs)
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """``(tool, word, n_occurrences, word_rank)`` for the most common words of each frequent tool.

        Words are pre-aggregated by label set, so only the counts fan out to the matching tools.
        """
        words = self.commands.select(
            "tools", "n_jobs", explode(extract_words("text")).alias("word")
        )
        by_label_set = words.groupBy("tools", "word").agg(
            F.sum("n_jobs").alias("count")
        )
        label_set_tools = stage(self._matching_tools(), "label-set-tools")
        by_tool = (
            lookup_join(
                by_label_set,
                label_set_tools,
                ["tools"],
                spread_by="word",
                count_keys_in=self.commands,
            )
            .filter("tool IS NOT NULL")
            .groupBy("tool", "word")
            .agg(F.sum("count").alias("n_occurrences"))
        )
        order_by = [desc("n_occurrences"), "word"]
        return stage(
            top_per_group(
                by_tool, ["tool"], order_by, self.rules.top_words, "word_rank"
            ),
            "candidates",
        )

    @cached_property
    def precision(self) -> DataFrame:
        """Per candidate, the number of jobs containing the word as a substring and the fraction that used the tool."""
        matches = substring_join(
            self.commands, "text", self.candidates.select("word").distinct(), "word"
        )
        by_label_set = stage(
            matches.groupBy("word", "tools").agg(F.sum("n_jobs").alias("count")),
            "word-hits",
        )
        has_tool = array_contains("tools", col("tool"))
        counts = (
            lookup_join(
                by_label_set,
                self.candidates.select("word", "tool"),
                ["word"],
                spread_by="tools",
            )
            .groupBy("tool", "word")
            .agg(
                F.sum("count").alias("n_jobs"),
                F.sum(when(has_tool, col("count")).otherwise(0)).alias("n_with_tool"),
            )
        )
        tool_share = col("n_with_tool") / col("n_jobs")
        return counts.withColumns(
            {"tool_share": tool_share, "accepted": tool_share > self.rules.min_share}
        )

    @cached_property
    def dictionary(self) -> DataFrame:
        """``(tool, keyword, tool_share, mined)`` for the accepted words and the name of each frequent tool."""
        accepted = self.precision.filter("accepted").selectExpr(
            "tool", "word AS keyword", "tool_share"
        )
        name_keywords = self.frequent_tools.selectExpr("tool", "tool AS keyword")
        return (
            accepted.unionByName(name_keywords, allowMissingColumns=True)
            .groupBy("tool", "keyword")
            .agg(F.max("tool_share").alias("tool_share"))
            .withColumn("mined", col("tool_share").isNotNull())
        )

    @cached_property
    def _label_sets(self) -> DataFrame:
        return stage(
            self.commands.groupBy("tools").agg(F.sum("n_jobs").alias("n_jobs")),
            "label-sets",
        )

    def _matching_tools(self) -> DataFrame:
        """Return ``(tools, tool)`` rows mapping each label set to the frequent tools its words are attributed to."""
        frequent = self.frequent_tools.select("tool")
        if self.rules.match == "member":
            return self._label_sets.select(
                "tools", explode("tools").alias("tool")
            ).join(frequent, "tool", "semi")
        label_sets = self._label_sets.select(
            "tools", as_category("tools").alias("tool_list")
        )
        return character_subset_join(label_sets, "tool_list", frequent, "tool").select(
            "tools", "tool"
        )


def invert_dictionary(dictionary: DataFrame) -> DataFrame:
    """Return one row per keyword, with all its tools in ``claimed_by`` and the lexicographically last in ``tool``."""
    return dictionary.groupBy("keyword").agg(
        F.max("tool").alias("tool"), sorted_set("tool").alias("claimed_by")
    )
