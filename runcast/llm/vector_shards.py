"""Assign vectors to overlapping shards so that two vectors within a small angle are very likely to share a shard.

An oversized shard is split by fitting k-means on a sample and assigning each member to its nearest few centroids.
Splitting is hierarchical, so no step needs more than one shard's centroids, regardless of the number of vectors.

Splitting would fragment a very large near-duplicate cluster, so each such cluster (a *clump*) gets a dedicated shard
that also includes nearby vectors. Its *core* is the vectors within half the angle threshold of its centroid: any two
are within the threshold and need no comparison. Shards that remain oversized are hash-partitioned into *parts*.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from runcast.llm.arrays import GOLDEN_RATIO_64, flatten_text_bytes, mix64
from runcast.llm.embeddings import normalise_rows
from runcast.operators.frames import union_all
from runcast.operators.lookup import lookup_join
from runcast.sources.scratch import stage

_KMEANS_ITERATIONS = 4
_MIN_SAMPLED_DUPLICATES = 4
# Radius of a clump's shard as a multiple of the angle threshold. It covers every match of a core vector.
_DUPLICATE_RADIUS_FACTOR = 1.5
# Upper bound on the angular error from storing a vector in half precision.
_ANGLE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ShardingSettings:
    """Sharding parameters. ``rows`` is the target shard size; shards over four times that are split or partitioned.

    Each split fits up to ``fan_out`` centroids on at most ``sample_rows`` members, then assigns every member to its
    ``overlap`` nearest centroids.
    """

    rows: int = 512
    overlap: int = 2
    fan_out: int = 256
    sample_rows: int = 4096

    @property
    def capacity(self) -> int:
        """Approximate maximum number of members per task."""
        return 4 * self.rows


def pack_unit_vectors(vectors: np.ndarray) -> pa.Array:
    """Serialise unit vectors as float16 bytes, which is precise enough for approximate neighbour search."""
    fp16 = vectors.astype("<f2")
    offsets = np.arange(len(fp16) + 1, dtype=np.int32) * 2 * fp16.shape[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(fp16),
        [None, pa.py_buffer(offsets), pa.py_buffer(fp16.ravel())],
    )


def unpack_unit_vectors(packed: pa.ChunkedArray) -> np.ndarray:
    """Deserialise unit vectors from a non-empty column produced by `pack_unit_vectors`."""
    fp16 = flatten_text_bytes(packed.combine_chunks())[0].view("<f2")
    return normalise_rows(fp16.reshape(len(packed), -1).astype(np.float32))


def assign_shards(
    points: DataFrame, angle: float, sharding: ShardingSettings
) -> DataFrame:
    """Assign ``points`` (``node``, ``direction``) to shards, returning one row per assignment.

    The ``seat`` struct describes the assignment: ``core``, ``shard``, ``part`` and the shard's partition count
    ``n_parts``. The first ``n_open`` partitions hold the non-core members.
    """
    members = points.selectExpr(
        "node",
        "direction",
        "0L AS shard",
        "false AS core",
        f"{2**63 - 1} AS split_below",
    )
    members = stage(members, "members")
    assignments = []
    while True:
        sizes = members.groupBy("shard", "split_below").agg(
            count("*").alias("size"), count_if("core").alias("own")
        )
        non_core_parts_expr = f"ceil((size - own) / {sharding.capacity})"
        sizes = sizes.selectExpr(
            "shard",
            "size",
            f"size > {sharding.capacity} AND size < split_below AS crowded",
            f"int({non_core_parts_expr}) AS n_open",
            f"int({non_core_parts_expr} + ceil(own / {sharding.capacity})) AS n_parts",
        )
        sizes = stage(sizes, "shard-sizes")
        members_with_size = lookup_join(
            members, sizes, ["shard"], how="inner", spread_by="node"
        )
        part_expr = "int(if(core, n_open + pmod(xxhash64(node), n_parts - n_open), pmod(xxhash64(node), n_open))) AS part"
        assignment_expr = f"struct(core, shard, {part_expr}, n_open, n_parts) AS seat"
        assignments.append(
            members_with_size.filter("NOT crowded").selectExpr(
                "node", "direction", assignment_expr
            )
        )
        if sizes.filter("crowded").isEmpty():
            return union_all(assignments)
        members = stage(
            _split_shards(members_with_size.filter("crowded"), angle, sharding),
            "members",
        )


def _split_shards(
    members: DataFrame, angle: float, sharding: ShardingSettings
) -> DataFrame:
    """Reassign members to child shards. Centroids are cogrouped with slices of their shard to avoid a broadcast."""
    members = members.selectExpr(
        "shard", "size", "node", "direction", "pmod(xxhash64(shard, node), size) AS lot"
    )
    sample = members.filter(col("lot") < sharding.sample_rows).groupBy("shard")
    centroids = sample.applyInArrow(
        lambda rows: _fit_centres(rows, angle, sharding),
        "shard long, size long, centres array<float>, clumps array<double>",
    )
    last_slice = f"size div {sharding.rows}"
    replicated_centroids = stage(centroids, "centres").selectExpr(
        "*", f"explode(sequence(0, {last_slice})) AS slice"
    )
    slices = members.withColumn("slice", expr(f"lot % ({last_slice} + 1)"))
    cogrouped = slices.groupBy("shard", "slice").cogroup(
        replicated_centroids.groupBy("shard", "slice")
    )
    return cogrouped.applyInArrow(
        lambda rows, model: _assign_child_shards(rows, model, angle, sharding.overlap),
        "node long, direction binary, shard long, core boolean, split_below long",
    )


def _fit_centres(
    sample: pa.Table, angle: float, sharding: ShardingSettings
) -> pa.Table:
    """Return one row with a shard's centroids. Each near-duplicate group gets its own to avoid being split."""
    sample = sample.sort_by([("lot", "ascending"), ("node", "ascending")])[
        : sharding.sample_rows
    ]
    vectors = unpack_unit_vectors(sample["direction"])
    size = sample["size"][0].as_py()
    groups, ungrouped = _find_near_duplicate_groups(vectors, angle, sharding.fan_out)
    means = normalise_rows(groups @ vectors)
    is_clump = groups.mean(axis=1) * size > sharding.capacity / 2

    n_clusters = max(
        min(math.ceil(size * sharding.overlap / sharding.rows), sharding.fan_out),
        4 * sharding.overlap,
    )
    centroids = np.concatenate(
        [
            _k_means(vectors[ungrouped] if ungrouped.any() else means, n_clusters),
            means[~is_clump],
        ]
    )
    model = {
        "centres": [centroids.astype(np.float32).ravel()],
        "clumps": [means[is_clump].astype(float).ravel()],
    }
    return pa.table({"shard": sample["shard"][:1], "size": [size], **model})


def _find_near_duplicate_groups(
    vectors: np.ndarray, angle: float, max_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the largest groups within ``angle`` of a seed vector, and a mask of vectors far from them all."""
    blocks = np.array_split(vectors, len(vectors) // 512 + 1)
    density = np.concatenate(
        [
            np.count_nonzero(block @ vectors.T >= math.cos(angle), axis=1)
            for block in blocks
        ]
    )
    groups = []
    ungrouped = np.ones(len(vectors), bool)
    while (
        len(groups) < max_groups
        and (density * ungrouped).max() >= _MIN_SAMPLED_DUPLICATES
    ):
        seed_idx = (density * ungrouped).argmax()
        groups.append(vectors @ vectors[seed_idx] >= math.cos(angle))
        centroid = normalise_rows(groups[-1][None] @ vectors)[0]
        ungrouped &= vectors @ centroid < math.cos(_DUPLICATE_RADIUS_FACTOR * angle)
        ungrouped[seed_idx] = False
    return np.array(groups, bool).reshape(-1, len(vectors)), ungrouped


def _k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = vectors[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        is_member = (vectors @ centroids.T).argmax(axis=1) == np.arange(len(centroids))[
            :, None
        ]
        centroids = normalise_rows(
            is_member[is_member.any(axis=1)].astype(vectors.dtype) @ vectors
        )
    return centroids


def _assign_child_shards(
    members: pa.Table, model: pa.Table, angle: float, overlap: int
) -> pa.Table:
    """Assign each member to its nearest child shards and any nearby clumps. Members inside a clump go only to clumps.

    Clumps and shards that are barely smaller than their parent are not split again.
    """
    if not len(members):
        return pa.table({})
    vectors = unpack_unit_vectors(members["direction"])
    flat_arrays = (model[name][0].values.to_numpy() for name in ("centres", "clumps"))
    centroids, clumps = (values.reshape(-1, vectors.shape[1]) for values in flat_arrays)
    clump_angles = np.arccos(
        np.clip(normalise_rows(vectors.astype(float)) @ normalise_rows(clumps).T, -1, 1)
    )
    near_rows, clump_idx = np.nonzero(
        clump_angles <= _DUPLICATE_RADIUS_FACTOR * angle + _ANGLE_TOLERANCE
    )

    outside_rows = np.flatnonzero((clump_angles > angle).all(axis=1))
    overlap = min(overlap, len(centroids))
    nearest = np.argpartition(
        -(vectors[outside_rows] @ centroids.T), overlap - 1, axis=1
    )[:, :overlap]

    child_idx = np.append(nearest, len(centroids) + clump_idx)
    parent_id = model["shard"].to_numpy().view(np.uint64)
    assigned = members.select(["node", "direction"]).take(
        np.append(np.repeat(outside_rows, overlap), near_rows)
    )
    shard_cols = {
        "shard": mix64(
            parent_id * GOLDEN_RATIO_64 + child_idx.astype(np.uint64) + 1
        ).view(np.int64),
        "core": np.append(
            np.zeros(nearest.size, bool),
            clump_angles[near_rows, clump_idx] <= angle / 2 - _ANGLE_TOLERANCE,
        ),
        "split_below": np.where(
            child_idx < len(centroids), model["size"][0].as_py() * 7 // 8, 0
        ),
    }
    return pa.table(dict(zip(assigned.column_names, assigned.columns)) | shard_cols)
