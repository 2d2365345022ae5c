"""Jobs that run each operator on a directory of corpus tables and return a compact per-row report.

Reports replace long values with digests so that runs can be compared.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from staffgauge.llm import bpe, quality, toxicity
from staffgauge.llm.chats import format_chats
from staffgauge.llm.clustering import KMeans, cluster_vectors
from staffgauge.llm.decontamination import find_contamination
from staffgauge.llm.near_duplicates import NearDuplicateConfig, group_near_duplicates
from staffgauge.llm.pieces import id_bytes, tokenize
from staffgauge.llm.pigeonhole import link_similar_vectors
from staffgauge.llm.prefix_trie import build_prefix_trie, with_end_digests
from staffgauge.llm.secret_scan import SECRET_PATTERNS, RANDOM, find_secrets
from staffgauge.llm.surrogates import replace_personal_data
from staffgauge.llm.tables import (
    HOLDOUT_CONDITION,
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from staffgauge.llm.token_store import read_token_store, write_token_store
from staffgauge.llm.top_products import top_inner_products
from staffgauge.storage import materialize, resolve_output_folder

log = logging.getLogger(__name__)

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.staffgauge.surrogate.secret"
DEMO_KEY = "public key for trials"


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document and report the positions of the surrogates.

    The key is read from the session config ``spark.staffgauge.surrogate.secret``.
    """
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so the surrogates come from a key that is public",
            SURROGATE_KEY_CONF,
        )
    pseudonymized_df = replace_personal_data(
        read_documents(spark, data_dir), (key or DEMO_KEY).encode()
    )
    count_expr = "bigint(size(surrogates)) AS n_replaced"
    return pseudonymized_df.selectExpr("doc_id", "text", count_expr, "surrogates")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count, duplicate group and keep flag at cosine similarity 0.9."""
    return link_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    encoded_df = bpe.encode_texts(
        read_documents(spark, data_dir), tokenizer, and_decode=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_frames(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TOKENIZER,
) -> DataFrame:
    """Write all documents to a token store, then read it back and report on each document."""
    store_dir = resolve_output_folder(spark, output_dir, "tokens")
    tokens = tokenize(read_documents(spark, data_dir), tokenizer, END_OF_DOCUMENT_ID)
    write_token_store(tokens, store_dir, id_bytes=id_bytes(tokenizer))
    stored_df = read_token_store(spark, store_dir, packed=True)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the maximal conversations as ChatML and report the assistant spans."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: matched word count and matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds."""
    documents = read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir, "toxic")
    model = toxicity.fit_toxicity_model(documents, labels)
    scored_df = toxicity.score_toxicity(documents, model)
    scored_df = materialize(scored_df.select("doc_id", "lang", "score"))
    out_of_sample_labels = toxicity.select_out_of_sample_labels(labels, model)
    thresholds = toxicity.tune_language_thresholds(
        scored_df, out_of_sample_labels, MIN_TOXICITY
    )
    flagged_df = toxicity.flag_by_language(scored_df, thresholds, MIN_TOXICITY)
    language_exprs = (
        "threshold AS language_threshold",
        "flagged AS flagged_in_language",
    )
    return flagged_df.selectExpr(*_prediction_columns(MIN_TOXICITY), *language_exprs)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, a digest of known-format matches, and all spans.

    Each span covers the full match, so an assignment's span starts at its keyword.
    """

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    def build_spans_expr(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    known_format_expr = f"filter(secrets, s -> s.kind != '{RANDOM}')"
    return find_secrets(read_documents(spark, data_dir), with_keywords=True).selectExpr(
        "doc_id",
        *map(build_count_expr, SECRET_PATTERNS),
        f"sha2({build_spans_expr(known_format_expr)}, 256) AS base_sha256",
        f"{build_spans_expr('secrets')} AS spans",
        build_count_expr(RANDOM),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of high quality and whether it meets the threshold."""
    documents = read_documents(spark, data_dir)
    model = quality.fit_quality_model(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return quality.score_quality(documents, model).selectExpr(
        *_prediction_columns(MIN_QUALITY)
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (three-word shingles, similarity 0.85) and flag which one to keep."""
    config = NearDuplicateConfig(shingle_words=3, similarity=0.85)
    return group_near_duplicates(read_documents(spark, data_dir), config).drop("n_rows")


def centroid_clustering(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 40,
    dimensions: int = 64,
    rounds: int = 5,
    seed: int = 2,
) -> DataFrame:
    """Report each vector's cluster, squared distance, inertia metrics and centroid digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    clustering = cluster_vectors(
        embeddings, KMeans(clusters, dimensions, rounds, seed=seed)
    )
    cluster_stats_df = clustering.clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "sum(inertia) OVER () AS inertia",
        "sha2(array_join(cast(centroid AS ARRAY<STRING>), ','), 256) AS centroid_sha256",
    )
    joined_df = clustering.members.join(broadcast(cluster_stats_df), "cluster")
    return joined_df.select(*clustering.members.columns, *cluster_stats_df.columns[1:])


def conversation_prefix_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix with its members, leaves and savings."""
    return with_end_digests(
        build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def exact_top_k_search(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top-k inner products for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter(f"vec_id % {query_every} = 0"), embeddings, k
    )


def _prediction_columns(min_score: float) -> tuple[str, ...]:
    holdout_expr = f"coalesce({HOLDOUT_CONDITION}, false) AS held_out"
    return "doc_id", holdout_expr, "score", f"int(score >= {min_score}D) AS predicted"
