"""Training data preparation for tree models, with passes over the data shared across models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, xxhash64

from runcast.concurrency import map_concurrently, run_concurrently
from runcast.models.encoders import CategoryEncoder, code_column
from runcast.models.groups import GROUP, value_by_group, with_segment_groups
from runcast.models.inputs import Features
from runcast.models.specs import ModelSpec
from runcast.operators.frames import union_all
from runcast.operators.quantiles import bucket_edges_by_group
from runcast.sources.scratch import stage_with_metrics
from runcast.trees.binning import Binning, Condition
from runcast.trees.training import TrainingSet

# Clamp infinite values, since no threshold can lie above infinity. For tree splits this bound is equivalent.
_MAX_VALUE_SQL = "1e100D"


class PreparedTrainingData(NamedTuple):
    """A model's fitted encoder and encoded training set."""

    encoder: CategoryEncoder
    training: TrainingSet


def bounded(number: str) -> str:
    """Return SQL that casts a numeric feature to double and clamps it to a finite range."""
    return f"greatest(least(double({number}), {_MAX_VALUE_SQL}), -{_MAX_VALUE_SQL})"


def tree_inputs(features: Features, encoders: Mapping[int, CategoryEncoder]) -> Column:
    """Build an array column with one double per feature, for rows encoded by group.

    Target statistics are rounded to single precision to remove differences caused by summation order.
    """
    exact_cases = "".join(
        f"WHEN {group} THEN {{0}} "
        for group, encoder in encoders.items()
        if encoder.gives_binary_inputs
    )
    template = (
        f"CASE {GROUP} {exact_cases}ELSE double(float({{0}})) END"
        if exact_cases
        else "double(float({0}))"
    )
    inputs = [
        *(template.format(code_column(name)) for name in features.categorical),
        *map(bounded, features.numeric),
    ]
    return expr(f"cast(array({', '.join(inputs)}) AS array<double>)")


def prepare_training_data(
    specs: Sequence[ModelSpec], train_df: DataFrame, tasks: int = 0
) -> list[PreparedTrainingData]:
    """Fit each model's encoder and bucket edges on its own segment. All models must use the same features.

    Rows are tagged with a group ID per model, so additional models add rows but no extra passes over the data.
    """
    (features,) = {spec.features for spec in specs}
    numeric_df = with_segment_groups(
        train_df, [spec.segment for spec in specs]
    ).selectExpr(GROUP, *(f"{bounded(name)} AS {name}" for name in features.numeric))
    (encoders, staged_df, summaries), numeric_conditions = run_concurrently(
        train_df.sparkSession,
        lambda: _encode_training_rows(specs, train_df, features),
        lambda: _build_threshold_conditions(numeric_df, specs),
    )
    target_stat_conditions = _build_threshold_conditions(
        _select_target_statistics(staged_df, specs, features), specs
    )

    prepared = []
    for (group, encoder), (size, mean, stddev, checksum) in zip(
        encoders.items(), summaries
    ):
        thresholds = numeric_conditions[group] + target_stat_conditions[group]
        digits = [
            Condition(name, digit)
            for name in features.categorical
            for digit in range(encoder.n_digits(name))
        ]
        binning = Binning(features.names, thresholds + digits)
        digest = f"{type(encoder).__name__} {size} {checksum}"
        group_df = staged_df.filter(col(GROUP) == group).drop(GROUP)
        prepared.append(
            PreparedTrainingData(
                encoder,
                TrainingSet(group_df, binning, size, mean, stddev, digest, tasks),
            )
        )
    return prepared


def fit_encoders(
    specs: Sequence[ModelSpec], train_df: DataFrame
) -> tuple[dict[int, CategoryEncoder], DataFrame]:
    """Return the fitted encoders by group ID and the encoded rows. Encoders of the same class are fitted together."""
    df = with_segment_groups(train_df, [spec.segment for spec in specs])

    def fit(
        encoder_cls: type[CategoryEncoder],
    ) -> tuple[dict[int, CategoryEncoder], DataFrame]:
        groups = [
            group for group, spec in enumerate(specs) if spec.encoder is encoder_cls
        ]
        return encoder_cls.fit_groups(
            df.filter(col(GROUP).isin(groups)), specs[0].features.categorical, groups
        )

    encoder_maps, encoded_dfs = zip(
        *map_concurrently(
            df.sparkSession, fit, dict.fromkeys(spec.encoder for spec in specs)
        )
    )
    return dict(
        sorted(item for encoders in encoder_maps for item in encoders.items())
    ), union_all(encoded_dfs)


def _encode_training_rows(
    specs: Sequence[ModelSpec], train_df: DataFrame, features: Features
) -> tuple[dict[int, CategoryEncoder], DataFrame, list[Row]]:
    encoders, encoded_df = fit_encoders(specs, train_df)
    label = value_by_group(
        {group: col(spec.target.label) for group, spec in enumerate(specs)}
    ).cast("double")
    row_hash = xxhash64("row_sha2", *features.names, label).alias("lot")
    examples_df = encoded_df.select(
        GROUP,
        row_hash,
        tree_inputs(features, encoders).alias("inputs"),
        label.alias("label"),
    )
    return encoders, *stage_with_metrics(
        examples_df, "encoded", [_summarise_group(group) for group in encoders]
    )


def _summarise_group(group: int) -> Column:
    """Aggregate a group's row count, label statistics and checksum. Decimals make the sums independent of row order."""
    label, row_hash = (
        f"if({GROUP} = {group}, {name}, NULL)" for name in ("label", "lot")
    )
    return expr(
        f"struct(count({label}) AS size, double(avg(try_cast({label} AS decimal(32, 13)))) AS mean,"
        f" stddev_pop({label}) AS deviation, sum(cast({row_hash} AS decimal(20, 0))) AS checksum)"
    )


def _select_target_statistics(
    examples_df: DataFrame, specs: Sequence[ModelSpec], features: Features
) -> DataFrame:
    """Select one column per target-encoded feature, excluding groups that use binary encoding."""
    groups = [
        group
        for group, spec in enumerate(specs)
        if not spec.encoder.gives_binary_inputs
    ]
    stat_exprs = [
        f"inputs[{i}] AS {name}"
        for i, name in enumerate(features.categorical)
        if groups
    ]
    return examples_df.filter(col(GROUP).isin(groups)).selectExpr(GROUP, *stat_exprs)


def _build_threshold_conditions(
    numeric_df: DataFrame, specs: Sequence[ModelSpec]
) -> list[list[Condition]]:
    """Build each group's split conditions, one per bucket edge of each column."""
    edges_by_group = bucket_edges_by_group(
        numeric_df, GROUP, [spec.learner.max_bins for spec in specs]
    )
    return [
        [
            Condition(name, threshold=edge)
            for name, edges in group_edges.items()
            for edge in edges
        ]
        for group_edges in edges_by_group
    ]
