"""Small helpers for building and reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from a JSON literal, so reading it does not require a Python worker."""
    records_json = lit(json.dumps(list(records), default=str))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(records_json, f"array<struct<{schema}>>"))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def fill_missing_groups(
    df: DataFrame, key: str, values: Sequence[Any], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Return exactly one summary row per key in ``values``, with ``count_cols`` set to 0 for missing groups."""
    key_type = df.schema[key].dataType.simpleString()
    expected_keys = create_literal_df(
        df.sparkSession, ({key: value} for value in values), f"{key} {key_type}"
    )
    return expected_keys.join(df, key, "left").fillna(0, list(count_cols))


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with columns ``id_cols``, ``feature`` and ``value``."""
    return df.unpivot(list(id_cols), list(feature_cols), "feature", "value")
