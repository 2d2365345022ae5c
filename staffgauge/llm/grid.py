"""Quantize embeddings to integer vectors so sums and products don't depend on evaluation order."""

from pyspark.sql import DataFrame

from staffgauge.functions.expressions import aliased_columns
from staffgauge.llm.frames import prepare_for_join
from staffgauge.storage import materialize

# Inner products and squared distances fit in 64 bits for vectors up to this norm.
MAX_VECTOR_NORM = 2**30


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and only finite values."""
    # ``array_contains`` returns null instead of false if an element is null, which drops the row.
    finite_checks = (
        f"NOT array_contains(embedding, float('{value}'))"
        for value in ("nan", "inf", "-inf")
    )
    valid_df = embeddings.filter(" AND ".join(["vec_id IS NOT NULL", *finite_checks]))
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def deduplicate_embeddings(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Keep the maximum ``embedding`` per ``vec_id`` in ``df``, a subset of ``source_df``.

    Duplicates are detected from the source ids alone. As long as the duplicate ids are few enough
    to broadcast, vectors with unique ids are not shuffled.
    """
    id_counts_df = (
        source_df.selectExpr("bigint(vec_id) AS vec_id").groupBy("vec_id").count()
    )
    duplicate_ids_df = prepare_for_join(
        id_counts_df.filter("`count` > 1").select("vec_id")
    )
    unique_df, duplicates_df = (
        df.join(duplicate_ids_df, "vec_id", how) for how in ("left_anti", "left_semi")
    )
    return unique_df.union(
        duplicates_df.groupBy("vec_id").agg(
            *aliased_columns(embedding="max(embedding)")
        )
    )


def quantize_and_store(valid_df: DataFrame, scale: float) -> DataFrame:
    """Quantize with ``floor(scale * x)`` and materialize ``vec_id``, ``vector`` and ``length``.

    ``length`` is the L2 norm of the quantized vector. The job fails if it exceeds
    ``MAX_VECTOR_NORM``, since downstream results would overflow.
    """
    quantized_cols = aliased_columns(
        vector=f"transform(embedding, x -> floor({float(scale)}D * double(x)))"
    )
    norm_expr = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length"
    )
    quantized_df = valid_df.select("vec_id", *quantized_cols).selectExpr("*", norm_expr)
    error_expr = "raise_error(concat('Vector ', vec_id, ' is too long for this scale'))"
    checked_cast_expr = f"if(length <= {MAX_VECTOR_NORM}, cast(vector AS ARRAY<INT>), {error_expr}) AS vector"
    return materialize(quantized_df.selectExpr("vec_id", checked_cast_expr, "length"))
