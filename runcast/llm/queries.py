"""Run each operator on a data directory's ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    from_json,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from runcast.llm.bpe import Tokenizer
from runcast.llm.chunk_dedup import remove_duplicate_chunks
from runcast.llm.corpus import select_texts
from runcast.llm.decontamination import find_contamination
from runcast.llm.embedding_dedup import embedding_components
from runcast.llm.embeddings import is_finite
from runcast.llm.exact_dedup import deduplicate_stream
from runcast.llm.line_dedup import remove_duplicate_lines
from runcast.llm.near_dedup import near_duplicate_components
from runcast.llm.pii import BASE_KINDS, find_personal_data
from runcast.llm.prefix_trie import PrefixTrie
from runcast.llm.quality import score_quality
from runcast.llm.sentence_svm import SentenceSvm
from runcast.llm.suffix_dedup import remove_repeated_strings
from runcast.llm.toxicity import fit_toxicity, toxicity_score
from runcast.llm.whitening import Whitening, identity_error
from runcast.sources.scratch import stage

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
WHITENED_COMPONENTS = 8
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document kept from that group."""
    report = deduplicate_stream(spark, f"{data_dir}/documents.parquet", store)
    return report.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = select_texts(docs).select(
        "doc_id", toxicity_score(fit_toxicity_model(docs, data_dir)).alias("score")
    )
    return _select_predictions(scored, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels for evaluation."""
    is_holdout = _fold_index(5).eqNullSafe(0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .selectExpr("doc_id", "quality AS label")
    )
    return _select_predictions(
        score_quality(read_table(spark, data_dir, "documents"), labels),
        is_holdout,
        QUALITY_THRESHOLD,
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and return each document's removed spans and remaining text.

    The digest covers the remaining bytes. In ``text``, a partially removed UTF-8 character is replaced with U+FFFD.
    """
    deduplicated = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
        "make_valid_utf8(string(kept)) AS text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near-duplicates and whether the document is kept."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks that occur earlier in the corpus."""
    deduplicated = remove_duplicate_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", "bigint(size(spans)) AS n_spans", "text"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return remove_duplicate_lines(read_table(spark, data_dir, "documents")).drop(
        "removed"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).drop("ids")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the finite embeddings and return one row per embedding and leading component.

    Each value c is first quantised to ``floor(1024 c) + 100000``. ``deviation`` is exactly n^2 times the vector's squared
    distance from the mean of all ``n`` vectors, or null on 64-bit overflow. ``explained`` is the component's explained
    variance ratio, and ``identity_error`` measures how far the output covariance is from the identity matrix.
    """
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    quantised = finite_embeddings.selectExpr(
        "vec_id",
        "transform(embedding, c -> try_add(floor(1024 * double(c)), 100000)) AS x",
    )
    whitening = Whitening.fit(quantised, WHITENED_COMPONENTS, "x")
    n = lit(whitening.scatter.count).cast("long")
    totals = _double_array_literal(whitening.scatter.totals).try_cast("array<long>")
    residuals = zip_with(
        "x",
        totals,
        lambda x, total: try_subtract(try_multiply(n, zeroifnull(x)), total),
    )
    deviation = aggregate(
        residuals, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened = stage(
        whitening.transform(quantised, "x").select(
            "vec_id", deviation.alias("deviation"), "whitened"
        ),
        "whitened",
    )
    return whitened.select("*", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        _double_array_literal(whitening.explained)[col("pos")].alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count (cosine similarity >= 0.9), connected component and whether it is kept."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def describe_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per `PrefixTrie` node, with a digest of the ids of the conversations that end there."""
    trie = PrefixTrie.build(turns, conversations)
    node_columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    nodes_with_digests = trie.nodes.join(
        trie.end_digests().hint("merge"), "node", "left"
    )
    return nodes_with_digests.selectExpr(
        *node_columns, "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256"
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> SentenceSvm:
    """Fit the toxicity SVM on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity(docs, labels.selectExpr("doc_id", "toxic AS label"))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids`` and the `token_counts` columns. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer = Tokenizer.load(
        docs.sparkSession,
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}",
    )
    return tokenizer.encode(docs, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _double_array_literal(values: Iterable[float]) -> Column:
    return from_json(lit(json.dumps(list(map(float, values)))), "array<double>")


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold_index(3).eqNullSafe(1)


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
