"""Fast pruning of candidate set pairs with no false negatives (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

Each element of a set flips one bit of its bitmap. The Hamming distance between two bitmaps is a lower bound on
the size of the sets' symmetric difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct

# Must be a power of two. Words are stored as struct fields to avoid array bounds checks in joins.
_BITMAP_WORDS = 16


def build_set_bitmaps(elements: DataFrame, *keys: str) -> DataFrame:
    """Compute each set's ``size`` and ``bitmap`` from a DataFrame with one row per ``element``."""
    word_index = f"(shiftright(element, 6) & {_BITMAP_WORDS - 1})"
    bit_mask = "shiftleft(1L, int(element & 63))"
    words = (
        expr(f"bit_xor(if({word_index} = {i}, {bit_mask}, 0L))").alias(f"word{i}")
        for i in range(_BITMAP_WORDS)
    )
    return elements.groupBy(*keys).agg(
        count("*").alias("size"), struct(*words).alias("bitmap")
    )


def bitmap_filter_sql(threshold_percent: int) -> str:
    """Build a SQL predicate for whether sets ``x`` and ``y`` could reach ``threshold_percent`` Jaccard similarity."""
    hamming_distance = " + ".join(
        f"bit_count(x.bitmap.word{i} ^ y.bitmap.word{i})" for i in range(_BITMAP_WORDS)
    )
    return f"({hamming_distance}) * {100 + threshold_percent} <= (x.size + y.size) * {100 - threshold_percent}"
