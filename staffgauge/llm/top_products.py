"""Exact top-k inner product search, with candidates grouped by L2 norm.

An initial pass over the highest-norm candidates gives each query a lower bound on its k-th score.
Candidates are grouped into bands of similar norm, and a query is routed only to the bands that can
reach its lower bound. Each band is split into shards and its queries into blocks, so a task holds
one bounded tile even when the norms are skewed. :mod:`~staffgauge.llm.norm_buckets` searches a
tile and returns at most k rows per query.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc

from staffgauge.functions.expressions import constant, aliased_columns, with_columns
from staffgauge.llm.batches import flatten_list_array
from staffgauge.llm.grid import (
    deduplicate_embeddings,
    quantize_and_store,
    filter_valid_embeddings,
)
from staffgauge.llm.norm_buckets import NO_LOWER_BOUND, TOLERANCE, TileSearch, Vectors
from staffgauge.operators.ranking import top_n_per_group
from staffgauge.session import run_concurrently
from staffgauge.storage import materialize

# Norms within a band differ by at most 9%, and the quantized range spans fewer than 250 bands.
_BAND_EXPR = "int(8 * log2(1 + length))"
_BANDS_SCHEMA = "ARRAY<STRUCT<band: INT, longest: DOUBLE, shards: BIGINT>>"
_TILE_KEYS = ["band", "shard", "block"]


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the search. They do not affect the result.

    A task holds up to about ``tile_rows`` queries and as many candidates, and processes candidates
    ``bucket_rows`` at a time. Lower bounds come from the ``bucket_rows`` highest-norm candidates.
    """

    tile_rows: int = 65_536
    bucket_rows: int = 1024


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    exclude_self: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantized to ``floor(scale * x)``, and the score is the exact inner product. Ranks start at 1,
    with ties broken by ascending id. ``exclude_self`` skips the candidate with the query's own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The rest are
    deduplicated by id, keeping the greatest vector. Shorter vectors, including empty ones, are
    zero-padded. If there are fewer than ``k`` candidates, all are returned. If either input is
    empty, so is the result.
    """
    if min(k, tiling.tile_rows, tiling.bucket_rows) < 1:
        raise ValueError(
            "The number of results and the sizes of tiles must be at least 1"
        )
    prepare_jobs = (
        partial(_prepare_embeddings, df, scale) for df in (queries, candidates)
    )
    query_df, candidate_df = run_concurrently(candidates.sparkSession, prepare_jobs)
    candidate_df = with_columns(candidate_df, band=_BAND_EXPR)
    query_df = materialize(
        query_df.withColumn(
            "floor", _kth_score_lower_bound(candidate_df, k, exclude_self, tiling)
        )
    )

    bands = constant(_compute_band_stats(candidate_df, tiling), _BANDS_SCHEMA)
    eligible_bands = (
        f"filter({bands}, band -> band.longest * length * {1 + TOLERANCE}D >= floor)"
    )
    query_bands = query_df.selectExpr("*", f"inline({eligible_bands})")
    block_counts = aliased_columns(blocks=f"ceil(count(*) / {tiling.tile_rows})")
    tile_counts = broadcast(query_bands.groupBy("band", "shards").agg(*block_counts))

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return pa.table(
            _search(query_table, candidate_table, k, exclude_self, tiling).results()
        )

    query_tiles = _replicate_to_tiles(
        query_bands.join(tile_counts, ["band", "shards"]), "block", "shard", "floor"
    )
    candidate_tiles = _replicate_to_tiles(
        candidate_df.join(tile_counts, "band"), "shard", "block"
    )
    cogrouped = query_tiles.groupBy(_TILE_KEYS).cogroup(
        candidate_tiles.groupBy(_TILE_KEYS)
    )
    matches = cogrouped.applyInArrow(
        search_tile, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    top_matches = top_n_per_group(matches, ["query_id"], "score DESC, vec_id", k)
    return top_matches.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def _prepare_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    return quantize_and_store(
        deduplicate_embeddings(filter_valid_embeddings(embeddings), embeddings), scale
    )


def _kth_score_lower_bound(
    candidates: DataFrame, k: int, exclude_self: bool, tiling: TilingConfig
) -> Column:
    """Return a lower bound on each query's k-th score, using only the highest-norm candidates."""
    top_by_norm = candidates.orderBy(desc("length"), "vec_id").limit(tiling.bucket_rows)
    broadcast_candidates = candidates.sparkSession.sparkContext.broadcast(
        top_by_norm.toArrow()
    )

    @arrow_udf("BIGINT")
    def compute_lower_bounds(
        ids: pa.Array, vectors: pa.Array, norms: pa.Array
    ) -> pa.Array:
        initial_bounds = np.full(len(ids), NO_LOWER_BOUND)
        query_table = pa.table(
            dict(vec_id=ids, vector=vectors, length=norms, floor=initial_bounds)
        )
        return pa.array(
            _search(
                query_table, broadcast_candidates.value, k, exclude_self, tiling
            ).floors
        )

    return compute_lower_bounds("vec_id", "vector", "length")


def _compute_band_stats(candidates: DataFrame, tiling: TilingConfig) -> list[dict]:
    """Return each band's maximum norm and shard count, shrinking shards to avoid idle cores."""
    bands = (
        candidates.groupBy("band")
        .agg(*aliased_columns(longest="max(length)", size="count(*)"))
        .collect()
    )
    rows_per_core = (
        sum(band.size for band in bands)
        / candidates.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_shard = min(tiling.tile_rows, max(rows_per_core, tiling.bucket_rows))
    return [
        {**band.asDict(), "shards": math.ceil(band.size / rows_per_shard)}
        for band in bands
    ]


def _replicate_to_tiles(
    df: DataFrame, hash_axis: str, replicate_axis: str, *extra_columns: str
) -> DataFrame:
    """Hash rows on one tile axis and replicate on the other, so a pair shares exactly one tile."""
    return df.selectExpr(
        "band AS band",
        f"pmod(xxhash64(vec_id), {hash_axis}s) AS {hash_axis}",
        f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
        *("vec_id", "vector", "length", *extra_columns),
    )


def _search(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    exclude_self: bool,
    tiling: TilingConfig,
) -> TileSearch:
    """Search one tile. Dimensions present on only one side contribute zero and are not unpacked."""
    tables = query_table, candidate_table.sort_by("vec_id")
    num_dims = min(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1 for table in tables
    )
    queries, candidates = (_unpack_vectors(table, num_dims) for table in tables)
    lower_bounds = query_table["floor"].to_numpy()
    return TileSearch(queries, lower_bounds, candidates, k, exclude_self).run(
        tiling.bucket_rows
    )


def _unpack_vectors(table: pa.Table, num_dims: int) -> Vectors:
    values, offsets = flatten_list_array(table["vector"].combine_chunks())
    matrix = np.zeros((len(table), num_dims), np.int32)
    for dim in range(num_dims):
        has_dim = offsets[:-1] + dim < offsets[1:]
        matrix[has_dim, dim] = values[offsets[:-1][has_dim] + dim]
    return Vectors(table["vec_id"].to_numpy(), matrix, table["length"].to_numpy())
