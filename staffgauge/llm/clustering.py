"""K-means over embeddings in whole numbers, so that any cluster of machines gives the same result.

A round is one pass over the stored vectors. Each task assigns its rows by Orchard's search and adds
them up per centroid, so the shuffle carries one small table per task however large a cluster is.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from staffgauge.functions.expressions import aliased_columns
from staffgauge.llm.batches import list_array_to_matrix, broadcast_factory, records
from staffgauge.llm.grid import quantize_and_store, filter_valid_embeddings
from staffgauge.llm.orchard import OrchardIndex
from staffgauge.session import create_local_dataframe
from staffgauge.storage import materialize

# The neighbour lists take 12 bytes for each pair of centroids in every worker: 200 MB at this size.
MAX_CLUSTERS = 4096


@dataclass(frozen=True)
class KMeans:
    """What to cluster and for how long. Each component x is taken as ``floor(scale * x)``."""

    clusters: int
    dimensions: int
    rounds: int = 20
    scale: float = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.clusters <= MAX_CLUSTERS
            or self.dimensions < 1
            or self.rounds < 0
        ):
            raise ValueError(
                f"K-means needs 1 to {MAX_CLUSTERS} clusters, dimensions and rounds"
            )


class ClusteringResult(NamedTuple):
    """The result of :func:`cluster_vectors`.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance`` to the centroid.
    ``clusters`` has each ``cluster`` with its ``centroid``, ``size`` and summed ``inertia``.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    embeddings: DataFrame, settings: KMeans, start: DataFrame | None = None
) -> ClusteringResult:
    """Cluster the rows of ``vec_id`` and ``embedding``; other columns are ignored.

    The centroids start as the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, and are
    numbered from 0 in that order. A round moves each to the floor of its members' mean, and leaves
    one without members where it is. Of equally near centroids, a vector takes the first.

    Given the ``clusters`` of an earlier result as ``start``, the rounds go on from its centroids.
    With no rounds, that sorts new vectors into known clusters.

    Rows are left out that have no id, or whose vector is null, of another number of dimensions, or
    holds a null or non-finite number. Repeated rows and ids count each time. With fewer vectors
    than clusters there is one centroid per vector, so an empty table gives two empty tables.
    """
    usable = filter_valid_embeddings(embeddings).filter(
        f"size(embedding) = {settings.dimensions}"
    )
    given = None if start is None else _collect_centroids(start, settings)
    vectors = quantize_and_store(usable, settings.scale)
    centroids = _init_centroids(vectors, settings) if given is None else given
    for _ in range(settings.rounds):
        before, centroids = centroids, _update_centroids(vectors, centroids)
        if np.array_equal(before, centroids):
            break
    members = materialize(_members(vectors, centroids))
    totals = members.groupBy("cluster").agg(
        *aliased_columns(size="count(*)", inertia="sum(distance)")
    )
    listed = (
        {"cluster": n, "centroid": own} for n, own in enumerate(centroids.tolist())
    )
    clusters = create_local_dataframe(
        embeddings.sparkSession, listed, "cluster INT, centroid ARRAY<BIGINT>"
    )
    return ClusteringResult(members, clusters.join(totals, "cluster", "left").fillna(0))


def _init_centroids(vectors: DataFrame, settings: KMeans) -> np.ndarray:
    drawn = vectors.selectExpr(
        f"sha2(concat('{settings.seed}:', vec_id), 256) AS draw", "vector"
    )
    chosen = drawn.orderBy("draw", "vector").limit(settings.clusters).collect()
    return np.array([row.vector for row in chosen], np.int64).reshape(
        -1, settings.dimensions
    )


def _collect_centroids(clusters: DataFrame, settings: KMeans) -> np.ndarray:
    rows = (
        clusters.select("cluster", "centroid")
        .orderBy("cluster")
        .take(settings.clusters + 1)
    )
    shapes = [(row.cluster, len(row.centroid or ())) for row in rows]
    if shapes != [(number, settings.dimensions) for number in range(settings.clusters)]:
        wanted = f"{settings.clusters} centroids of {settings.dimensions} dimensions"
        raise ValueError(f"The start must have {wanted}, numbered from 0")
    return np.array([row.centroid for row in rows], np.int64)


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round. A cluster's row of sums ends in the number of its members."""
    orchard, (count, width) = (
        broadcast_factory(vectors.sparkSession, OrchardIndex, centroids),
        centroids.shape,
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            points = list_array_to_matrix(batch["vector"], width)
            nearest, _ = orchard().nearest(points)
            order = np.argsort(nearest)
            used, firsts, sizes = np.unique(
                nearest[order], return_index=True, return_counts=True
            )
            sums[used, :-1] += np.add.reduceat(points[order], firsts, dtype=np.int64)
            sums[used, -1] += sizes
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "amount": sums.ravel()[cells]})

    partial = vectors.select("vector").mapInArrow(add_up, "cell BIGINT, amount BIGINT")
    cells, amounts = partial.groupBy("cell").sum("amount").toArrow().columns
    sums = np.zeros((count, width + 1), np.int64)
    sums.put(cells.to_numpy(), amounts.to_numpy())
    sizes = sums[:, -1:]
    return np.where(sizes > 0, sums[:, :-1] // np.maximum(sizes, 1), centroids)


def _members(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    orchard = broadcast_factory(vectors.sparkSession, OrchardIndex, centroids)
    width = centroids.shape[1]

    @arrow_udf("cluster INT, distance BIGINT")
    def assign(rows: pa.Array) -> pa.Array:
        nearest, distances = orchard().nearest(list_array_to_matrix(rows, width))
        return records(cluster=nearest.astype(np.int32), distance=distances)

    return vectors.select("vec_id", assign("vector").alias("found")).select(
        "vec_id", "found.*"
    )
