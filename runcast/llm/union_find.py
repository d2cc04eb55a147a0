"""Union-find on DataFrames.

A forest is a ``(node, root)`` table of non-root nodes. A union hooks one root under another, and pointer jumping
compresses the paths. Neither operation collects a whole component into a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from runcast.operators.lookup import lookup_join
from runcast.sources.scratch import stage


def find_roots(
    df: DataFrame, forest: DataFrame, node_col: str, root_col: str, spread_by: str
) -> DataFrame:
    """Set ``root_col`` to the root of the node in ``node_col``. ``spread_by`` must vary across a node's rows."""
    pointers = forest.select(col("node").alias(node_col), col("root").alias("_root"))
    return (
        lookup_join(df, pointers, [node_col], spread_by=spread_by)
        .withColumn(root_col, coalesce("_root", node_col))
        .drop("_root")
    )


def compress_paths(pointers: DataFrame) -> DataFrame:
    """Resolve materialised, acyclic ``(node, root)`` parent pointers so that each node points directly to its root.

    Each iteration halves the length of every path.
    """
    while True:
        updated = find_roots(pointers, pointers, "root", "next", spread_by="node")
        updated = stage(
            updated.selectExpr("node", "next AS root", "next != root AS moved"),
            "pointers",
        )
        pointers = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return pointers


def union(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the trees rooted at ``a`` and ``b`` for each row of ``edges`` and return the updated forest.

    In each iteration, every root hooks under its smallest adjacent root. A root that gains neither a parent nor a
    child hooks in the next iteration, so the number of iterations is logarithmic.
    """
    while not (edges := _normalise_links(edges)).isEmpty():
        parents = compress_paths(
            stage(
                edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root")),
                "hooks",
            )
        )
        forest = stage(
            find_roots(forest, parents, "root", "root", spread_by="node").unionByName(
                parents
            ),
            "forest",
        )
        edges = find_roots(
            find_roots(edges, parents, "a", "a", spread_by="b"),
            parents,
            "b",
            "b",
            spread_by="a",
        )
    return forest


def _normalise_links(edges: DataFrame) -> DataFrame:
    return stage(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "links",
    )
