"""Encode categorical features using lookup tables fitted on training rows only.

User and project cardinality grows with the log, so the lookup tables stay DataFrames and are joined, never collected.
Categories must not be null.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lpad,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from runcast.models.groups import GROUP, with_single_group, value_by_group
from runcast.models.inputs import RUN_CATEGORIES
from runcast.operators.frames import unpivot_features, get_shuffle_partitions, union_all
from runcast.operators.lookup import lookup_join
from runcast.operators.running import (
    BLOCK,
    assign_range_blocks,
    repartition_by_block,
    running_sum,
    with_running_aggregates,
)
from runcast.operators.sizes import fits_broadcast
from runcast.sources.filesystem import read_json, write_json
from runcast.sources.scratch import stage, stage_with_metrics

# Target encoding sorts each block once per feature, so these blocks are much smaller than a typical partition.
MAX_BLOCK_ROWS = 25_000


def code_column(feature: str) -> str:
    """Return the name of the column that holds a feature's encoded value."""
    return f"{feature}__code"


class CategoryEncoder(ABC):
    """Base class for encoders backed by a ``(category, code)`` lookup table, keyed by ``feature=value``."""

    gives_binary_inputs: ClassVar[bool]

    def __init__(
        self, codes: DataFrame, features: Sequence[str], unseen: float | None
    ) -> None:
        self.codes = codes
        self.features = list(features)
        self.unseen = unseen

    @classmethod
    @abstractmethod
    def fit_groups(
        cls, train: DataFrame, features: Sequence[str], groups: Sequence[int]
    ) -> tuple[dict[int, Self], DataFrame]:
        """Fit an independent encoder on each group's rows, and return the encoders and the encoded training data."""

    @classmethod
    def fit_transform(
        cls, train: DataFrame, features: Sequence[str]
    ) -> tuple[Self, DataFrame]:
        """Like `fit_groups`, but fit a single encoder on ungrouped rows."""
        encoders, encoded = cls.fit_groups(with_single_group(train), features, [0])
        return encoders[0], encoded.drop(GROUP)

    def n_digits(self, feature: str) -> int:
        """Return the number of bits that encode a feature, or 0 if its code is used as a numeric input."""
        return 0

    @abstractmethod
    def inputs(self, feature: str) -> list[str]:
        """Return a feature's model inputs as SQL expressions over an encoded row."""

    @abstractmethod
    def _arguments(self) -> dict[str, Any]:
        """Return the constructor arguments other than the lookup table."""

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add each feature's `code_column`."""
        return encode_groups(with_single_group(rows), {0: self}).drop(GROUP)

    def listing(self) -> DataFrame:
        """Return the lookup table as ``(feature, category, code)``, without the ``feature=`` prefix on categories."""
        split_keys = self.codes.select(
            split("category", "=", 2).alias("halves"), "code"
        )
        return split_keys.selectExpr(
            "halves[0] AS feature", "halves[1] AS category", "double(code) AS code"
        )

    def save(self, path: str) -> None:
        """Write the encoder to a new folder."""
        self.codes.write.parquet(f"{path}/codes")
        write_json(self.codes.sparkSession, f"{path}/encoder.json", self._arguments())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by `save`."""
        return cls(
            spark.read.parquet(f"{path}/codes"),
            **read_json(spark, f"{path}/encoder.json"),
        )


class BinaryEncoder(CategoryEncoder):
    """Indexes each feature's values from 1 in code-point order; each bit of the index is one model input.

    Values not seen in training are encoded as 0.
    """

    gives_binary_inputs = True

    def __init__(self, codes: DataFrame, widths: Mapping[str, int]) -> None:
        super().__init__(codes, list(widths), unseen=0)
        self.widths = dict(widths)

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> Self:
        """Fit the encoder by indexing the distinct values in ``train``."""
        return cls._number_values(with_single_group(train), features, [0])[0]

    @classmethod
    def fit_groups(
        cls, train: DataFrame, features: Sequence[str], groups: Sequence[int]
    ) -> tuple[dict[int, Self], DataFrame]:
        encoders = cls._number_values(train, features, groups)
        return encoders, encode_groups(train, encoders)

    @classmethod
    def _number_values(
        cls, train: DataFrame, features: Sequence[str], groups: Sequence[int]
    ) -> dict[int, Self]:
        values = unpivot_features(train, [GROUP], features).distinct()
        indexed = with_running_aggregates(
            values, [GROUP, "feature"], ["value"], {"code": running_sum(lit(1))}
        )
        codes = indexed.select(
            GROUP,
            "feature",
            _category_key("feature", "value").alias("category"),
            "code",
        )
        max_template = "max(if({} = {} AND feature = '{}', code, 1))"
        max_exprs = [
            ", ".join(
                max_template.format(GROUP, group, feature) for feature in features
            )
            for group in groups
        ]
        table, metrics = stage_with_metrics(
            codes, "codes", [expr(f"struct({fields})") for fields in max_exprs]
        )
        return {
            group: cls(
                _get_group_codes(table, group),
                {
                    name: (max_code or 1).bit_length()
                    for name, max_code in zip(features, max_codes)
                },
            )
            for group, max_codes in zip(groups, metrics)
        }

    def n_digits(self, feature: str) -> int:
        return self.widths[feature]

    def inputs(self, feature: str) -> list[str]:
        return [
            f"bit_get({code_column(feature)}, {bit})"
            for bit in reversed(range(self.widths[feature]))
        ]

    def digits(self, feature: str) -> Column:
        """Format an encoded feature as a binary string, most significant bit first."""
        return lpad(F.bin(code_column(feature)), self.widths[feature], "0")

    def _arguments(self) -> dict[str, Any]:
        return {"widths": self.widths}


class OrderedTargetEncoder(CategoryEncoder):
    """Encodes a value as its mean training ``log_target``, smoothed with the overall mean as a prior of weight 1.

    Each training row is encoded using only rows with a smaller hash, which prevents target leakage
    (the ordered target statistics of Prokhorenkova et al., NeurIPS 2018).
    """

    gives_binary_inputs = False

    @classmethod
    def fit_groups(
        cls, train: DataFrame, features: Sequence[str], groups: Sequence[int]
    ) -> tuple[dict[int, Self], DataFrame]:
        means = [avg(when(col(GROUP) == group, col("log_target"))) for group in groups]
        parallelism = min(
            get_shuffle_partitions(train),
            train.sparkSession.sparkContext.defaultParallelism,
        )
        n_blocks = max(parallelism, math.ceil(train.count() / MAX_BLOCK_ROWS))
        blocks, metrics = stage_with_metrics(
            assign_range_blocks(train, ["row_sha2"], n_blocks), "training-blocks", means
        )
        priors = dict(zip(groups, metrics))
        prior = value_by_group(priors).cast("double")
        by_block = unpivot_features(
            blocks, [GROUP, BLOCK, "log_target"], features
        ).groupBy(GROUP, "feature", "value", BLOCK)
        subtotals = stage(
            by_block.agg(
                F.sum("log_target").alias("_sum"), F.count("*").alias("_count")
            ),
            "subtotals",
        )
        codes = subtotals.groupBy(
            GROUP, _category_key("feature", "value").alias("category")
        ).agg(_smoothed_mean(F.sum("_sum"), F.sum("_count"), prior).alias("code"))
        table = stage(codes, "codes")
        encoders = {
            group: cls(_get_group_codes(table, group), features, priors[group])
            for group in groups
        }
        return encoders, _encode_in_order(blocks, n_blocks, subtotals, features, prior)

    def inputs(self, feature: str) -> list[str]:
        return [code_column(feature)]

    def _arguments(self) -> dict[str, Any]:
        return {"features": self.features, "unseen": self.unseen}


ENCODERS = {
    encoder_cls.__name__: encoder_cls
    for encoder_cls in (BinaryEncoder, OrderedTargetEncoder)
}


def encode_groups(
    rows: DataFrame, encoders: Mapping[int, CategoryEncoder]
) -> DataFrame:
    """Add each feature's `code_column`, using the encoder for the row's group.

    Small lookup tables are broadcast once for all features. For large ones, a join per feature is avoided by encoding
    the distinct value combinations of two feature sets: the run-level categories, and all others, which have about as
    many combinations as there are (project, user, day) triples. The rows are therefore shuffled at most twice.
    """
    (features,) = {tuple(encoder.features) for encoder in encoders.values()}
    codes = union_all(
        encoder.codes.withColumn(GROUP, lit(group))
        for group, encoder in encoders.items()
    )
    if fits_broadcast(codes):
        encoded = _join_broadcast_codes(rows, codes, features)
    else:
        encoded = rows
        for is_run_level in (False, True):
            if feature_subset := [
                name for name in features if (name in RUN_CATEGORIES) == is_run_level
            ]:
                join_key = _combination(feature_subset)
                lookup = _encode_combinations(rows, codes, feature_subset)
                encoded = lookup_join(
                    encoded.select("*", join_key),
                    lookup,
                    ["_combination"],
                    count_keys_in=rows.select(join_key),
                )
                encoded = encoded.drop("_combination")
    unseen = value_by_group(
        {group: encoder.unseen for group, encoder in encoders.items()}
    )
    return encoded.withColumns(
        {name: coalesce(name, unseen) for name in map(code_column, features)}
    )


def _join_broadcast_codes(
    rows: DataFrame, codes: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Broadcast-join all codes in one SQL statement, since chained DataFrame joins are re-analysed at every step."""
    code_columns = ", ".join(
        f"of_{name}.code AS {code_column(name)}" for name in features
    )
    join_condition = "of_{0}.{1} = own.{1} AND of_{0}.category = '{0}=' || own.{0}"
    joins = " ".join(
        f"LEFT JOIN {{codes}} of_{name} ON {join_condition.format(name, GROUP)}"
        for name in features
    )
    statement = f"SELECT own.*, {code_columns} FROM {{rows}} own {joins}"
    return rows.sparkSession.sql(statement, rows=rows, codes=broadcast(codes))


def _combination(features: Sequence[str]) -> Column:
    """Return a 128-bit hash of a row's group and feature values."""
    hashes = (
        xxhash64(lit(part), GROUP, *features).alias(part) for part in ("high", "low")
    )
    return struct(*hashes).alias("_combination")


def _encode_combinations(
    rows: DataFrame, codes: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Look up the feature codes of each distinct `_combination` in a single join."""
    combinations = (
        rows.select(GROUP, *features).distinct().select("*", _combination(features))
    )
    values = unpivot_features(combinations, [GROUP, "_combination"], features)
    categories = stage(
        values.withColumn("category", _category_key("feature", "value")).drop("value"),
        "categories",
    )
    encoded = lookup_join(
        categories, codes, [GROUP, "category"], spread_by="_combination"
    )
    columns = (
        F.max(when(col("feature") == name, col("code"))).alias(code_column(name))
        for name in features
    )
    return stage(encoded.groupBy("_combination").agg(*columns), "combinations")


def _get_group_codes(table: DataFrame, group: int) -> DataFrame:
    return table.filter(col(GROUP) == group).select("category", "code")


def _encode_in_order(
    blocks: DataFrame,
    n_blocks: int,
    subtotals: DataFrame,
    features: Sequence[str],
    prior: Column,
) -> DataFrame:
    """Compute ordered target statistics for all features in one shuffle, without a task per category.

    Each value's totals from preceding blocks are added to a block as an offset row. That row has a null hash,
    so it sorts first, and nulls for all other features, so it does not affect their statistics.
    """
    block_window = Window.partitionBy(GROUP, "feature", "value").orderBy(BLOCK)
    offsets = subtotals.select(
        GROUP,
        BLOCK,
        *(
            when(col("feature") == feature, col("value")).alias(feature)
            for feature in features
        ),
        *(
            _sum_preceding(block_window, name).alias(name)
            for name in ("_sum", "_count")
        ),
    ).filter("_count > 0")
    rows = blocks.withColumns({"_sum": col("log_target"), "_count": lit(1)})
    codes = {}
    for feature in features:
        window = Window.partitionBy(GROUP, feature, BLOCK).orderBy("row_sha2")
        codes[code_column(feature)] = _smoothed_mean(
            _sum_preceding(window, "_sum"), _sum_preceding(window, "_count"), prior
        )
    encoded = repartition_by_block(
        rows.unionByName(offsets, allowMissingColumns=True), n_blocks
    ).withColumns(codes)
    return encoded.filter("row_sha2 IS NOT NULL").drop(BLOCK, "_sum", "_count")


def _sum_preceding(window: WindowSpec, column: str) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _smoothed_mean(label_sum: Column, count: Column, prior: float | None) -> Column:
    return (zeroifnull(label_sum) + lit(prior)) / (zeroifnull(count) + 1)


def _category_key(feature: Column | str, value: Column | str) -> Column:
    return concat(feature, lit("="), value)
