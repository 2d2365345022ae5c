"""Near-duplicate detection: SuperMinHash LSH, exact Jaccard verification, union-find grouping.

Candidate pairs are never materialized. Overlapping buckets are merged into *candidate groups*, so
each shingle set is shuffled about once instead of once per band. Each task verifies a bounded tile
of one group, skips pairs it has already connected, and returns one edge per document.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from staffgauge.functions.expressions import aliased_columns, with_columns
from staffgauge.llm import superminhash
from staffgauge.llm.batches import (
    sizes_to_offsets,
    flatten_list_array,
    to_list_array,
    matrix_to_list_array,
    concat_ranges,
    records,
    text_udf,
)
from staffgauge.llm.components import EDGE_SCHEMA, connected_components
from staffgauge.llm.frames import temp_column_name, prepare_for_join
from staffgauge.storage import materialize

# Fixed load per document, added to its shingle count to bound the number of rows in a tile.
_DOCUMENT_OVERHEAD = 256


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Text is split on ASCII whitespace and A to Z are lowercased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``similarity``. Bands are chosen so that the false
    negative rate for a pair exactly at that threshold is below ``miss_rate``. ``tile_load`` is the
    approximate number of shingles verified together; it doesn't affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    signature_size: int = 192
    miss_rate: float = 1e-6
    tile_load: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles need a word, and the similarity must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are linked."""
        return Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()


def group_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Each connected component is identified by its smallest id, and that document is kept. Null or
    blank texts have no shingles and no edges. Rows with a null id are excluded. The ``n_rows`` rows
    that share an id count as one document; if their texts differ, one is selected by hash.
    """
    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS id", "text"
    )
    by_id = texts.select("id", _sketch(config).alias("sketch")).groupBy("id")
    deduplicated = by_id.agg(*aliased_columns(sketch="max(sketch)", n_rows="count(*)"))
    sketches = materialize(deduplicated.select("id", "n_rows", "sketch.*"))

    # Identical shingle sets need no comparison, so use the smallest id as their representative.
    by_fingerprint = sketches.filter("size > 0").groupBy("fingerprint", "size")
    representatives = materialize(
        by_fingerprint.agg(*aliased_columns(id="min(id)", buckets="any_value(buckets)"))
    )
    components = _link_candidates(
        texts, _build_candidate_groups(representatives), config
    )

    roots = representatives.join(components, "id", "left").selectExpr(
        "fingerprint", "coalesce(parent, id) AS root"
    )
    return sketches.join(prepare_for_join(roots), "fingerprint", "left").selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(root, id) AS component_id",
        "coalesce(root, id) = id AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` group, plus all rows with a null id."""
    groups = group_near_duplicates(documents, config)
    duplicate_ids = prepare_for_join(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    unique_rows = documents.join(duplicate_ids, "doc_id", "left_anti").to(
        documents.schema
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_rows
    duplicate_rows = documents.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
    row_col = temp_column_name()
    order_col = temp_column_name()
    sketched = duplicate_rows.select(
        "doc_id", struct("*").alias(row_col), _sketch(config).alias(order_col)
    )
    deduplicated = sketched.groupBy("doc_id").agg(
        max_by(row_col, order_col).alias(row_col)
    )
    return unique_rows.unionByName(deduplicated.select(f"{row_col}.*"))


def _sketch(config: NearDuplicateConfig) -> Column:
    signature_size = config.signature_size
    band_width = superminhash.band_width(
        config.similarity, signature_size, config.miss_rate
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = superminhash.shingle_sets(texts, config.shingle_words)
        signatures = superminhash.signatures(shingles, offsets, signature_size)
        return records(
            fingerprint=superminhash.fingerprints(shingles, offsets),
            size=np.diff(offsets),
            buckets=matrix_to_list_array(
                superminhash.band_buckets(signatures, band_width)
            ),
        )

    return text_udf(
        compute_sketches, "fingerprint BINARY, size BIGINT, buckets ARRAY<BIGINT>"
    )("text")


def _full_shingle_sets(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = superminhash.shingle_sets(texts, config.shingle_words)
        fingerprint = superminhash.fingerprints(shingles, offsets)
        return records(
            fingerprint=fingerprint,
            shingles=to_list_array(shingles.view(np.int64), offsets),
        )

    shingle_set_col = text_udf(
        compute_shingle_sets, "fingerprint BINARY, shingles ARRAY<BIGINT>"
    )("text")
    by_id = texts.select("id", shingle_set_col.alias("found")).groupBy("id")
    return by_id.agg(
        *aliased_columns(shingles="max_by(found.shingles, found.fingerprint)")
    )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return ``hub``, ``id`` and ``size`` rows. Documents that share a bucket also share a hub.

    A bucket's leader is its smallest id. Its hub, the candidate group key, is the smallest leader
    among the buckets containing that id.
    """
    banded = representatives.selectExpr("id", "size", "explode(buckets) AS bucket")
    buckets = banded.groupBy("bucket").agg(
        *aliased_columns(leader="min(id)", members="count(*)")
    )
    shared_buckets = prepare_for_join(buckets.filter("members > 1").drop("members"))
    members = materialize(
        banded.join(shared_buckets, "bucket").select("leader", "id", "size").distinct()
    )
    hubs = members.groupBy(col("id").alias("leader")).agg(F.min("leader").alias("hub"))
    return materialize(
        members.join(prepare_for_join(hubs), "leader")
        .select("hub", "id", "size")
        .distinct()
    )


def _link_candidates(
    texts: DataFrame, members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the connected components of all verified matches within the candidate groups.

    An oversized group is first split into shards that share only its first document, which connects
    a large cluster of near duplicates in linear time. A second pass compares the members that are
    still in different components.
    """
    candidate_texts = texts.join(
        prepare_for_join(members.select("id").distinct()), "id", "left_semi"
    )
    group_stats = members.groupBy("hub").agg(
        *aliased_columns(first="min(id)", shards=_shard_count("true", config))
    )
    candidates = members.join(prepare_for_join(group_stats), "hub").join(
        _full_shingle_sets(candidate_texts, config), "id"
    )
    candidates = materialize(candidates)
    tiles_expr = (
        "if(id = first, sequence(0, shards - 1), array(pmod(xxhash64(id), shards)))"
    )
    components = connected_components(
        _verify_candidates(
            with_columns(candidates, label="id", tiles=tiles_expr), config
        )
    )

    oversized = candidates.filter("shards > 1")
    labelled = oversized.join(components, "id", "left")
    labelled = materialize(
        labelled.selectExpr("hub", "id", "size", "nvl(parent, id) AS label")
    )
    group_status = labelled.groupBy("hub").agg(
        *aliased_columns(is_divided="min(label) < max(label)")
    )
    unresolved = prepare_for_join(group_status.filter("is_divided"))
    if unresolved.isEmpty():
        return components
    shingle_sets = oversized.join(unresolved, "hub", "left_semi").select(
        "hub", "id", "shingles"
    )
    remaining = _prune_candidates(
        labelled.join(unresolved, "hub", "left_semi"), shingle_sets, config
    )
    tiled = _cross_component_tiles(remaining, config).join(shingle_sets, ["hub", "id"])
    return connected_components(components.union(_verify_candidates(tiled, config)))


def _shard_count(condition: str, config: NearDuplicateConfig) -> str:
    return f"ceil(sum(if({condition}, size + {_DOCUMENT_OVERHEAD}, 0)) / {config.tile_load})"


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Drop members with too many unique shingles to match any other member of their group.

    These are mostly documents that hashed to the same bucket because of a common passage.
    """
    numerator, denominator = config.ratio
    exploded = shingle_sets.selectExpr("hub", "id", "explode(shingles) AS shingle")
    doc_freqs = exploded.groupBy("hub", "shingle").agg(
        *aliased_columns(id="min(id)", users="count(*)")
    )
    unique_counts = (
        doc_freqs.filter("users = 1")
        .groupBy("hub", "id")
        .agg(*aliased_columns(own="count(*)"))
    )
    with_counts = members.join(unique_counts, ["hub", "id"], "left")
    return materialize(
        with_counts.filter(
            f"(size - nvl(own, 0)) * {denominator} >= size * {numerator}"
        )
    )


def _cross_component_tiles(
    members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Assign tiles that pair each member outside its group's largest component with all others."""
    component_sizes = members.groupBy("hub", "label").count().groupBy("hub")
    largest = component_sizes.agg(
        *aliased_columns(main="max_by(label, struct(`count`, label))")
    )
    with_main = members.join(prepare_for_join(largest), "hub")
    outside_expr = _shard_count("label != main", config)
    inside_expr = _shard_count("label = main", config)
    shard_counts = with_main.groupBy("hub").agg(
        *aliased_columns(outside=outside_expr, inside=inside_expr)
    )
    shard_expr = "if(label != main, pmod(xxhash64(id), outside), outside + pmod(xxhash64(id), inside))"
    sharded = with_columns(
        with_main.join(prepare_for_join(shard_counts), "hub"), shard=shard_expr
    )
    paired_shards_expr = "sequence(0, if(label != main, outside + inside, outside) - 1)"
    tile_expr = "greatest(shard, other) * outside + least(shard, other)"
    return with_columns(
        sharded, tiles=f"transform({paired_shards_expr}, other -> {tile_expr})"
    )


def _verify_candidates(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["label"].to_numpy()
        new_labels = _merge_labels(
            old_labels, *flatten_list_array(tile["shingles"].combine_chunks()), config
        )
        edges = np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )
        return pa.table({"id": edges[0], "parent": edges[1]})

    tiled = members.selectExpr("hub", "explode(tiles) AS tile", "label", "shingles")
    return tiled.groupBy("hub", "tile").applyInArrow(verify_tile, EDGE_SCHEMA)


def _merge_labels(
    labels: np.ndarray,
    shingles: np.ndarray,
    offsets: np.ndarray,
    config: NearDuplicateConfig,
) -> np.ndarray:
    """Relabel similar sets with their smallest label, skipping pairs that already share a label."""
    numerator, denominator = config.ratio
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    shared_idx = np.flatnonzero(doc_freqs[codes] > 1)
    codes = codes[shared_idx]
    starts = np.searchsorted(shared_idx, offsets)
    labels = labels.copy()
    sizes = np.diff(offsets)
    shared_counts = np.diff(starts)

    def meets_threshold(
        overlap: np.ndarray, pivot: int, others: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * denominator
            >= (sizes[pivot] + sizes[others] - overlap) * numerator
        )

    for pivot in range(len(labels) - 1):
        others = pivot + np.flatnonzero(labels[pivot:] != labels[pivot])
        others = others[
            meets_threshold(
                np.minimum(shared_counts[pivot], shared_counts[others]), pivot, others
            )
        ]
        if len(others):
            in_pivot = np.zeros(len(doc_freqs), np.int32)
            in_pivot[codes[starts[pivot] : starts[pivot + 1]]] = 1
            hits = in_pivot[codes[concat_ranges(starts[others], shared_counts[others])]]
            overlap = np.add.reduceat(
                hits, sizes_to_offsets(shared_counts[others])[:-1], dtype=np.int64
            )
            matched_labels = labels[
                np.append(others[meets_threshold(overlap, pivot, others)], pivot)
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
