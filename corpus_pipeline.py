"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Every stage except the last preserves its input columns, whatever their names; the last reads only
``doc_id`` and ``text``. All stages process texts of any length without truncation and return an
empty DataFrame for empty input.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import hashlib
import inspect
import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from staffgauge import __version__
from staffgauge.llm import bpe, jobs, tables
from staffgauge.llm.decontamination import remove_contamination
from staffgauge.llm.frames import temp_column_name
from staffgauge.llm.near_duplicates import drop_near_duplicates
from staffgauge.llm.pieces import read_tokenizer
from staffgauge.llm.quality import fit_quality_model, filter_by_quality_score
from staffgauge.llm.secret_scan import redact_secrets
from staffgauge.session import start_session
from staffgauge.storage import glob_paths, resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and drop low-scoring documents. Null text is scored as empty.

    If no document is labeled, all are kept. Duplicate rows are kept or dropped together.
    """
    model = fit_quality_model(
        docs, tables.read_training_labels(spark, sf_dir, "quality")
    )
    return filter_by_quality_score(docs, model, jobs.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.8 similarity on five-word shingles).

    Only one row is kept per id. Rows with no words or a null id are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly contaminated.

    All other rows pass through unchanged, including duplicates and rows with null text.
    """
    benchmark = tables.read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_text_transform(docs, lambda df: remove_contamination(df, benchmark))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets. No rows are dropped, and null text stays null."""
    return _apply_text_transform(docs, redact_secrets)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a hash of the decoded text. Null text yields no tokens."""
    return bpe.encode_texts(docs, jobs.TOKENIZER, and_decode=True).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Rerunning with the same ``output_dir`` resumes after the last completed stage. Checkpoints are
    keyed by a hash of the stage's inputs, its source code and the package version, so changing
    any of these reruns that stage and all downstream stages.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = tables.read_documents(spark, sf_dir)
    deps = _stage_dependencies(spark, sf_dir)
    input_id = tables.compute_table_fingerprint(spark, sf_dir, "documents")
    for index, (name, stage) in enumerate(STAGES, 1):
        cache_key = repr(
            (input_id, deps.get(stage), inspect.getsource(stage), __version__)
        )
        prefix = f"{output_root}/{index}-{name}/{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
        if success_marker := next(glob_paths(spark, f"{prefix}-*/_SUCCESS"), None):
            path = success_marker.removesuffix("/_SUCCESS")
        else:
            path = f"{prefix}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        input_id = path.rpartition("/")[2]
    return docs


def _stage_dependencies(spark: SparkSession, sf_dir: str) -> dict[Callable, object]:
    """Return each stage's dependencies other than its input documents and source code."""
    return {
        filter_quality: (
            tables.compute_table_fingerprint(spark, sf_dir, "labels"),
            jobs.MIN_QUALITY,
        ),
        decontaminate: tables.compute_table_fingerprint(spark, sf_dir, "benchmark"),
        encode: read_tokenizer(jobs.TOKENIZER),
    }


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and recompute ``n_chars`` where the length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    old_length_col = temp_column_name()
    length = F.length("text")
    transformed_df = transform(docs.withColumn(old_length_col, length))
    n_chars = when(
        length != col(old_length_col), length.cast(docs.schema["n_chars"].dataType)
    )
    return transformed_df.withColumn("n_chars", n_chars.otherwise(col("n_chars"))).drop(
        old_length_col
    )


if __name__ == "__main__":
    run(start_session(), *sys.argv[1:]).show()
