"""Dimension lookups for large tables with potentially skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from runcast.operators.frames import get_shuffle_partitions
from runcast.operators.frequent import approx_most_frequent
from runcast.operators.sizes import fits_broadcast, fits_broadcast_on_disk
from runcast.sources.scratch import stage

# Any key beyond this limit has under 0.5% of the rows and is left to Spark's skew join optimisation.
MAX_SALTED_KEYS = 200
# Salt buckets are hash partitioned, and several small buckets balance better than one large one.
SALTS_PER_PARTITION = 4
_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    how: str = "left",
    spread_by: str = "row_sha2",
    match_nulls: bool = False,
    count_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``dimension`` to ``df`` on ``keys``; ``how`` is left, inner, semi or anti.

    A dimension within the session's broadcast threshold is broadcast. A larger one uses a salted shuffle join:
    each hot key's rows are hashed on ``spread_by`` into salt buckets smaller than a partition, and its dimension
    rows are replicated to every bucket. Detecting hot keys takes an extra scan of the key columns of ``df``.
    Pass ``count_keys_in`` to scan that DataFrame instead when ``df`` is streaming or expensive to compute.
    """
    if fits_broadcast(dimension):
        return join_on(df, broadcast(dimension), keys, how, match_nulls=match_nulls)

    n_salts = _salts_per_key(
        df if count_keys_in is None else count_keys_in, xxhash64(*keys)
    )
    salted_df = df.withColumn(_SALT, pmod(F.hash(spread_by), n_salts))
    salted_dimension = dimension.withColumn(
        _SALT, explode(sequence(lit(0), n_salts - 1))
    )
    return join_on(
        salted_df, salted_dimension, [*keys, _SALT], how, match_nulls=match_nulls
    ).drop(_SALT)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, leaving the left columns unchanged. ``match_nulls`` enables null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if match_nulls else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {operator} `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def ensure_size_stats(dimension: DataFrame, name: str) -> DataFrame:
    """Stage a dimension to get reliable size statistics, unless its source files are small enough to broadcast."""
    return dimension if fits_broadcast_on_disk(dimension) else stage(dimension, name)


def _salts_per_key(df: DataFrame, key_hash: Column) -> Column:
    """Return the number of salt buckets for each row's key, based on a single-pass frequency sketch."""
    estimates = approx_most_frequent(
        df, key_hash, MAX_SALTED_KEYS, counters=5 * MAX_SALTED_KEYS
    ).collect()
    top_keys, n_rows = estimates[0] if estimates else ([], 0)
    bucket_size = max(1, n_rows / (get_shuffle_partitions(df) * SALTS_PER_PARTITION))
    entries = ", ".join(
        f"{key}L, {math.ceil(count / bucket_size)}"
        for key, count in top_keys
        if count > bucket_size
    )
    return coalesce(expr(f"map({entries})").cast("map<long, int>")[key_hash], lit(1))
