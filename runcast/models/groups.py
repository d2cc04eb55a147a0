"""Process rows for several models in one pass. Each model's rows form a group, identified by the model's index."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

GROUP = "_group"


def with_single_group(df: DataFrame) -> DataFrame:
    """Assign all rows to group 0."""
    return df.withColumn(GROUP, lit(0))


def with_segment_groups(df: DataFrame, segments: Sequence[str | None]) -> DataFrame:
    """Emit each row once per matching segment, with the segment's index as its group. None matches all rows."""
    conditions = [
        lit(True) if segment is None else col("segment") == segment
        for segment in segments
    ]
    group_ids = array(
        *(when(condition, group_id) for group_id, condition in enumerate(conditions))
    )
    return df.withColumn(GROUP, explode(group_ids)).filter(col(GROUP).isNotNull())


def value_by_group(values: Mapping[int, Any]) -> Column:
    """Return the literal or column mapped to a row's group, or null if the group is not in ``values``."""
    return coalesce(
        *(when(col(GROUP) == group, value) for group, value in values.items()),
        lit(None),
    )
