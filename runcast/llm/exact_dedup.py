"""Incremental exact deduplication of a corpus ingested as Parquet files.

Two streaming queries run in sequence. The first records each new row's digest, id and location (file and row index).
The second maintains per-digest state in RocksDB with no TTL: the id and location of the first row seen, the id and
location of the row to keep, and the row count. The state holds no text: when a row matches a known digest, it and
the first row are fetched by location and their full texts are compared.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    unix_micros,
    when,
)

from runcast.llm.corpus import session_options, staged, text_or_empty, with_texts
from runcast.operators.lookup import lookup_join
from runcast.sources.batch_table import BatchTable
from runcast.sources.filesystem import stream_source
from runcast.sources.scratch import new_folder, stage
from runcast.sources.tables import BATCH_BYTES_PER_CORE
from runcast.streaming.sinks import append_rows, upsert_rows

_ROW_LOCATION_KEY = ("file", "position")
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def deduplicate_stream(
    spark: SparkSession,
    source: str,
    state_dir: str | None = None,
    digest_bytes: int = 32,
) -> DataFrame:
    """Ingest new files from the Parquet table ``source`` and return deduplication results for all rows seen so far.

    Texts are duplicates if they are identical after lower-casing A-Z. The largest ``doc_id`` in each group is kept.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the row location.

    State and checkpoints are stored in ``state_dir``: reusing it ingests only new files and resumes an interrupted
    run. Source files must not be moved or deleted. State is keyed by the first ``digest_bytes`` of the SHA-256; a
    shorter prefix means smaller state and more collisions, but never changes the result.

    Null and empty texts are equal. A null id is kept only if its group has no other id. Among rows with the same id
    and text, only the one whose location sorts last is ``kept``.
    """
    state_dir = state_dir or new_folder(spark, "exact-dedup")
    fingerprints = append_rows(
        _stream_fingerprints(spark, source), f"{state_dir}/arrivals"
    )
    digest = substring("sha256", 1, digest_bytes).alias("digest")
    fingerprint_stream = _read_rate_limited_stream(
        spark, fingerprints, f"{state_dir}/arrivals/table"
    )
    groups = fingerprint_stream.groupBy(digest).agg(
        F.min(struct("seen_at", *_ROW_LOCATION_KEY, "doc_id")).alias("first"),
        *_dedup_aggregates(),
    )
    with session_options(spark, _ROCKSDB_STATE_STORE_CONF):
        state = upsert_rows(groups, ["digest"], f"{state_dir}/state")

    rows = stage(
        lookup_join(
            fingerprints.select("*", digest), state, ["digest"], spread_by="position"
        ),
        "arrivals",
    )
    collisions = _detect_hash_collisions(rows, source, f"{state_dir}/collisions")
    if not collisions.isEmpty():
        rows = _resolve_hash_collisions(rows, collisions)
    return rows.select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        expr("file = keeper.file AND position = keeper.position").alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
        *_ROW_LOCATION_KEY,
    )


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is much faster but also changes other letters, so it is used only on ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _dedup_aggregates() -> list[Column]:
    return [
        F.max(struct("doc_id", *_ROW_LOCATION_KEY)).alias("keeper"),
        count("*").alias("group_size"),
    ]


def _select_with_row_location(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    # File listings may report the same path as either file:/a or file:///a.
    file_path = regexp_replace(metadata["file_path"], "^([^/]*:)///", "$1/")
    return df.select(
        file_path.alias("file"),
        metadata["row_index"].alias("position"),
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
    )


def _read_rate_limited_stream(
    spark: SparkSession, schema_df: DataFrame, path: str
) -> DataFrame:
    batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    return (
        spark.readStream.schema(schema_df.schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def _stream_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    stream = _select_with_row_location(
        _read_rate_limited_stream(
            spark, spark.read.parquet(source), stream_source(spark, source)
        )
    )
    sha256 = unhex(sha2(lower_ascii(col("text")), 256))
    seen_at = unix_micros(current_timestamp())
    return stream.select(
        *_ROW_LOCATION_KEY, "doc_id", sha256.alias("sha256"), seen_at.alias("seen_at")
    )


def _detect_hash_collisions(
    rows: DataFrame, source: str, collisions_dir: str
) -> DataFrame:
    """Return all rows so far whose text differs from the first row with their digest. Each match is checked once."""
    schema = rows.select("digest", *_ROW_LOCATION_KEY, lit("").alias("variant")).schema
    collisions = BatchTable(rows.sparkSession, collisions_dir, schema)
    high_watermark = max(map(int, collisions.applied()), default=0)
    hits = rows.filter(
        f"seen_at > {high_watermark} AND NOT (file = first.file AND position = first.position)"
    )
    max_seen_at = hits.agg(F.max("seen_at")).first()[0]
    if max_seen_at is not None:
        collisions.write(str(max_seen_at), _mismatches(hits, source))
    return collisions.read()


@staged
def _mismatches(hits: DataFrame, source: str) -> DataFrame:
    first_rows = hits.selectExpr(
        "digest", "first.file", "first.position", "true AS is_first"
    ).distinct()
    requests = stage(
        hits.selectExpr("digest", *_ROW_LOCATION_KEY, "false AS is_first").unionByName(
            first_rows
        ),
        "wanted",
    )
    fetched = stage(
        with_texts(
            requests,
            _select_with_row_location(hits.sparkSession.read.parquet(source)),
            _ROW_LOCATION_KEY,
        ),
        "fetched",
    )
    if fetched.count() != requests.count():
        raise FileNotFoundError(
            f"rows that were taken in earlier are no longer in {source}"
        )
    originals = fetched.filter("is_first").selectExpr("digest", "text AS original")
    pairs = lookup_join(
        fetched.filter("NOT is_first"), originals, ["digest"], spread_by="position"
    )
    text, original = col("text"), col("original")
    mismatches = pairs.filter(
        (text != original) & (lower_ascii(text) != lower_ascii(original))
    )
    return mismatches.select(
        "digest", *_ROW_LOCATION_KEY, lower_ascii(text).alias("variant")
    )


def _resolve_hash_collisions(rows: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup rows by text wherever a digest maps to more than one distinct text."""
    digests = stage(collisions.select("digest").distinct(), "collided")
    unaffected, colliding = (
        lookup_join(rows, digests, ["digest"], how=how, spread_by="position")
        for how in ("anti", "semi")
    )
    variants = colliding.drop("keeper", "group_size").join(
        collisions, ["digest", *_ROW_LOCATION_KEY], "left"
    )
    groups = stage(
        variants.groupBy("digest", "variant").agg(*_dedup_aggregates()), "variants"
    )
    regrouped = lookup_join(
        variants, groups, ["digest", "variant"], spread_by="position", match_nulls=True
    )
    return unaffected.unionByName(regrouped.drop("variant"))
