"""Readers for the corpus tables, each stored in the data directory as ``<name>.parquet``.

The tables are ``documents``, ``embeddings``, ``conversations``, ``benchmark`` and ``labels``.
"""

from pyspark.sql import DataFrame, SparkSession

from staffgauge.sources.tables import spread

# Holdout split: 25% of the documents, whose labels are never used for training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if the file splits would leave cores idle."""
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``column`` from the labels table as ``label``, excluding holdout documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return labels.selectExpr("doc_id", f"{column} AS label")


def compute_table_fingerprint(
    spark: SparkSession, data_dir: str, table: str
) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    files = spark.read.format("binaryFile").load(f"{data_dir}/{table}.parquet")
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
