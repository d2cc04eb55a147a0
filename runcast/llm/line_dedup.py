"""Remove exact and near-duplicate lines across a corpus using only built-in Spark functions.

Candidates are generated with MinHash LSH over character shingles, verified by exact Jaccard similarity and grouped
into connected components. The first line of each component is kept.

Each shingle is hashed once, and each MinHash coordinate ranks the hashes at a different bit offset. A signed minimum
starts with a one followed by zeros, a pattern that cannot overlap itself, so adjacent coordinates tend to select
different shingles. Every shingle contributes to every coordinate, and a line's buckets depend only on its shingle set.

Each row holds a block of shingles as scalar columns, so their minima are computed in generated code and the aggregate
is updated once per block. Signatures are computed map-side, so only they are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    first,
    greatest,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from runcast.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    session_options,
    staged,
    left_join_on_doc_key,
)
from runcast.llm.linking import Similarity, shared_buckets, similarity_forest
from runcast.llm.union_find import find_roots
from runcast.operators.lookup import lookup_join
from runcast.operators.sieve import BloomFilter
from runcast.sources.scratch import stage

# UTF-32 is fixed-width, so a shingle can be sliced by byte offset without scanning from the start of the line.
_BYTES_PER_CHAR = 4
# Larger blocks waste more work on padding and produce generated methods too large for the JVM to optimise.
_BLOCK_SHINGLES = 28
# Leaves 25 bits of the hash for the last coordinate to rank by.
_COORDINATES_PER_HASH = 40
_TRIM_CHARACTERS = " \t\r"
_LINE_POSITION_KEY = (*DOC_KEY, "number")
_SEARCH_OPTIONS = {
    # Fingerprints are high-cardinality, so Parquet dictionaries and the fast aggregation map fill up with few hits.
    "parquet.enable.dictionary": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Most stages process only the few candidate lines, so advisory-size partitions are cheaper than one per core.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


@dataclass(frozen=True)
class FuzzyLineMatcher:
    """Matches lines whose sets of ``shingle_chars``-character shingles are at least ``percent`` percent similar.

    With the default ``bands`` and ``band_rows``, over 99% of pairs at the threshold share an LSH bucket, as do
    nearly all pairs at 90% similarity. ``small_bucket`` is passed to `Similarity`.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 10
    band_rows: int = 4
    small_bucket: int = 32

    def buckets(self, lines: DataFrame) -> DataFrame:
        """Return one LSH ``bucket`` per node and band from ``(node, text)`` rows. ``copied`` flags exact duplicates."""
        coordinates = [f"min{i}" for i in range(self.bands * self.band_rows)]
        bands = (
            ", ".join(coordinates[band :: self.bands]) for band in range(self.bands)
        )
        buckets_sql = ", ".join(
            f"xxhash64({band}, {band_columns})"
            for band, band_columns in enumerate(bands)
        )
        banded = stage(
            self._signatures(lines).selectExpr(
                "node", "copied", f"array({buckets_sql}) AS buckets"
            ),
            "bands",
        )
        return banded.selectExpr("node", "copied", "explode(buckets) AS bucket")

    def shingles(self, text: Column) -> Column:
        """Return a line's shingles as 64-bit fingerprints, including duplicates."""
        shingle_bytes = self.shingle_chars * _BYTES_PER_CHAR

        def hash_shingles(encoded: Column) -> Column:
            starts = sequence(
                lit(1),
                greatest(length(encoded) - (shingle_bytes - 1), lit(1)),
                lit(_BYTES_PER_CHAR),
            )
            return transform(
                starts, lambda start: xxhash64(substring(encoded, start, shingle_bytes))
            )

        # Bind the encoded line to a lambda variable to avoid re-encoding it for every shingle.
        return transform(array(encode(text, "UTF-32")), hash_shingles)[0]

    def _signatures(self, lines: DataFrame) -> DataFrame:
        """Return one row per ``node`` with its ``copied`` flag and MinHash coordinates ``min0``, ``min1``, etc."""
        shingle_bytes = self.shingle_chars * _BYTES_PER_CHAR
        # Slice each block once and make it non-nullable, so extracting its shingles needs no overflow or null checks.
        block_sql = f"coalesce(substring(wide, start, {shingle_bytes + (_BLOCK_SHINGLES - 1) * _BYTES_PER_CHAR}), X'')"
        blocks = (
            lines.selectExpr("node", "encode(text, 'UTF-32') AS wide")
            .selectExpr("*", f"greatest(length(wide) - {shingle_bytes - 1}, 1) AS last")
            .selectExpr(
                "*",
                f"explode(sequence(1, last, {_BLOCK_SHINGLES * _BYTES_PER_CHAR})) AS start",
            )
            .selectExpr(
                "node", "start", f"{block_sql} AS block", "last - start + 1 AS last"
            )
        )
        # Pad a line's last block by repeating its last shingle, which does not affect the minima.
        starts = range(1, _BLOCK_SHINGLES * _BYTES_PER_CHAR, _BYTES_PER_CHAR)
        shingles = [
            f"substring(block, if(last < {start}, last, {start}), {shingle_bytes})"
            for start in starts
        ]
        hash_exprs, min_aggs = {}, []
        for coordinate in range(self.bands * self.band_rows):
            hash_index, shift = divmod(coordinate, _COORDINATES_PER_HASH)
            salt = f", {hash_index}" if hash_index else ""
            coordinate_hashes = {
                f"hash{hash_index}_{i}": f"xxhash64({shingle}{salt})"
                for i, shingle in enumerate(shingles)
            }
            hash_exprs |= coordinate_hashes
            shifted_sql = ", ".join(
                f"shiftleft({name}, {shift})" for name in coordinate_hashes
            )
            min_aggs.append(
                F.expr(f"min(int(shiftright(least({shifted_sql}), 32)))").alias(
                    f"min{coordinate}"
                )
            )
        hashed = blocks.selectExpr(
            "node", "start", *(f"{expr} AS {name}" for name, expr in hash_exprs.items())
        )
        return hashed.groupBy("node").agg(
            F.expr("count_if(start = 1) > 1").alias("copied"), *min_aggs
        )


def remove_duplicate_lines(
    docs: DataFrame, fuzzy: FuzzyLineMatcher = FuzzyLineMatcher()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, ``n_removed``, ``removed`` and deduplicated ``text``.

    ``removed`` lists zero-based line numbers. Lines are split on line feeds and compared after trimming spaces,
    tabs and carriage returns. Lines with the same 64-bit fingerprint are treated as equal. Each component keeps
    its first line in the document with the smallest id, so duplicates within a document are removed too.

    Blank lines are always kept. A null or empty text has no lines and is returned as an empty string. Rows with the
    same id and text count as one document and each get its result; different texts sharing an id are ordered by hash.
    """
    return left_join_on_doc_key(
        with_doc_key(docs), _find_duplicate_lines(docs, fuzzy)
    ).selectExpr(
        "doc_id",
        "bigint(if(text = '', 0, octet_length(text) - octet_length(replace(text, '\n')) + 1)) AS n_lines",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed",
        "coalesce(removed, array()) AS removed",
        f"coalesce({_remove_lines_sql('text')}, text) AS text",
    )


def apply_line_dedup(
    docs: DataFrame,
    fuzzy: FuzzyLineMatcher = FuzzyLineMatcher(),
    length_column: str = "n_chars",
) -> DataFrame:
    """Deduplicate lines as in `remove_duplicate_lines`, preserving all columns of ``docs``.

    When lines are removed from a document, ``length_column`` is updated if present, and the document is dropped if
    only blank lines remain. All other rows, including those with null text, are unchanged.
    """
    joined = left_join_on_doc_key(
        with_doc_key(docs), _find_duplicate_lines(docs, fuzzy)
    )
    deduplicated = joined.selectExpr(
        "row", f"{_remove_lines_sql('row.text')} AS shortened"
    )
    retained_docs = deduplicated.filter(
        f"NOT trim(LEADING '{_TRIM_CHARACTERS}\n' FROM shortened) <=> ''"
    )
    columns = {name: col("row")[name] for name in docs.columns}
    for name, value in {
        "text": col("shortened"),
        length_column: length("shortened"),
    }.items():
        if name in columns:
            columns[name] = coalesce(
                value.cast(docs.schema[name].dataType), columns[name]
            )
    return retained_docs.select(*(value.alias(name) for name, value in columns.items()))


def _remove_lines_sql(text_column: str) -> str:
    """Build a SQL expression that drops the ``removed`` lines from ``text_column``, or is null if there are none."""
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    return f"if(removed IS NULL, NULL, transform(array(split({text_column}, '\n')), lines -> array_join({kept_lines_sql}, '\n'))[0])"


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line: document key, line ``number``, trimmed ``text`` and fingerprint ``node``."""
    # Trimming characters other than spaces decodes the whole line, so trim only the lines that need it.
    needs_trim = " OR ".join(
        f"{side}swith(line, '{char}')"
        for side in ("start", "end")
        for char in _TRIM_CHARACTERS
    )
    exploded = with_doc_key(docs).selectExpr(
        *DOC_KEY, "posexplode_outer(split(text, '\n')) AS (number, line)"
    )
    lines = exploded.selectExpr(
        *_LINE_POSITION_KEY,
        f"if({needs_trim}, btrim(line, '{_TRIM_CHARACTERS}'), line) AS text",
    )
    return lines.filter("text != ''").withColumn("node", xxhash64("text"))


def _find_duplicate_lines(docs: DataFrame, fuzzy: FuzzyLineMatcher) -> DataFrame:
    """Return `DOC_KEY` and the ``removed`` line numbers for each document with lines to remove."""
    with session_options(docs.sparkSession, _SEARCH_OPTIONS):
        return _later_lines(_explode_lines(docs), fuzzy)


@staged
def _later_lines(lines: DataFrame, fuzzy: FuzzyLineMatcher) -> DataFrame:
    """Select all but the first line of each component from the output of `_explode_lines`, grouped by document."""
    candidates = _suspects(lines, fuzzy)
    candidate_lines = stage(BloomFilter(candidates, ["node"]).passed(lines), "found")
    members = candidates.filter("bucket IS NOT NULL")
    member_lines = BloomFilter(members, ["node"]).passed(candidate_lines)
    texts = member_lines.groupBy("node").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    similarity = Similarity(fuzzy.shingles, fuzzy.percent, fuzzy.small_bucket)
    forest = similarity_forest(members, stage(texts, "texts"), similarity)

    positions = candidate_lines.drop("text").withColumn(
        "place", F.hash(*_LINE_POSITION_KEY)
    )
    with_roots = stage(
        find_roots(positions, forest, "node", "root", spread_by="place").drop("node"),
        "rooted",
    )
    first_lines = stage(
        with_roots.groupBy("root").agg(
            F.min(struct(*_LINE_POSITION_KEY)).alias("first")
        ),
        "firsts",
    )
    duplicates = lookup_join(
        with_roots, first_lines, ["root"], spread_by="place"
    ).filter(struct(*_LINE_POSITION_KEY) != col("first"))
    return duplicates.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("number")).alias("removed")
    )


@staged
def _suspects(lines: DataFrame, fuzzy: FuzzyLineMatcher) -> DataFrame:
    """Return the rows of `shared_buckets`, plus a null-bucket row for each ``node`` with exact duplicates."""
    bands = fuzzy.buckets(lines)
    members = shared_buckets(bands.drop("copied"))
    return members.unionByName(
        bands.filter("copied").select("node").distinct(), allowMissingColumns=True
    )
