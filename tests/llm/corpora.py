"""Small test corpora. All words, names, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tests.building import make_df

Rows = list[tuple[int | None, str | None]]
# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "doc",
    "tag",
    "row",
    "node",
    "removed",
    "shortened",
    "stays",
    "n_items",
    "file",
    "_metadata",
    "a.b",
)
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, some with accents. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghklmnoprstuéß", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = random_text(seed * 1000 + index, 1)
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows covering null and duplicate ids, duplicate rows, and null, empty, blank, non-Latin and long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\n "),
        (None, None),
        (None, random_text(9004, 90)),
        (9005, random_text(9005, 90)),
        (9005, random_text(9005, 90)),
        (9006, random_text(9006, 20)),
        (9006, random_text(9007, 20)),
        (-9008, "日本語の文 🙂 Straße\x00\x1c İ"),
        (9009, random_text(9009, 12_000)),
    ]


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra nullable columns that collide with internal names."""
    return _with_extra_columns(
        make_df(spark, rows, "doc_id long, text string"), CLASHING_NAMES
    )


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    """Create a DataFrame of ids and vectors, with extra columns as in `make_documents_df`."""
    df = make_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return _with_extra_columns(
        df, ("vector", "node", "digest", "x", "pos", "col", "n_links", "a.b")
    )


def conversations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of conversation turns, with extra columns as in `make_documents_df`."""
    df = make_df(spark, rows, "conv_id long, turn long, role string, text string")
    return _with_extra_columns(
        df, ("depth", "node", "high", "n_chars", "_stretch", "a.b")
    )


def brute_force_components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def meets_jaccard_threshold(a: set, b: set, threshold_percent: int) -> bool:
    """Return whether both sets are non-empty and their Jaccard similarity meets the threshold."""
    return bool(a and b) and 100 * len(a & b) >= threshold_percent * len(a | b)


def _with_extra_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    extra_columns = [
        expr(f"if({df.columns[0]} % 2 = 0, 'extra', NULL)").alias(name)
        for name in column_names
    ]
    return df.coalesce(3).select("*", *extra_columns)
