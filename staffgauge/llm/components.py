"""Connected components by union-find within partitions and pointer jumping between them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staffgauge.functions.expressions import aliased_columns
from staffgauge.llm.frames import broadcast_if_small
from staffgauge.storage import materialize

EDGE_SCHEMA = "id BIGINT, parent BIGINT"

# Number of edges a task buffers before contracting them, regardless of partition size.
MAX_HELD_LINKS = 1 << 21


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, pointing every node at the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(links: DataFrame) -> DataFrame:
    """Reduce (``id``, ``parent``) edges to one edge from each id to its component's smallest id.

    Component roots have no output row. Edges are partitioned by their larger endpoint, so a large
    component is spread across all tasks and each task emits at most one edge per id.
    """
    edges = links.filter("id != parent").selectExpr(
        "greatest(id, parent) AS id", "least(id, parent) AS parent"
    )
    while True:
        partitioned = edges.distinct().repartition("id").sortWithinPartitions("id")
        forest = materialize(contract_partitions(partitioned))
        unconverged = materialize(_unconverged_nodes(forest))
        n_unconverged = unconverged.count()
        if not n_unconverged:
            return forest
        grandparents = broadcast_if_small(
            unconverged.withColumnRenamed("id", "parent"), n_unconverged
        )
        joined = forest.join(grandparents, "parent", "left")
        edges = joined.selectExpr("id", "coalesce(above, parent) AS parent")


def contract_partitions(links: DataFrame) -> DataFrame:
    """Reduce to about one edge per id per partition without a shuffle, preserving connectivity."""
    return links.select("id", "parent").mapInArrow(_contract_batches, EDGE_SCHEMA)


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract buffered edges into spanning forests.

    The last id's edge stays buffered on each flush, so an id with consecutive edges emits only one.
    """
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["id"], batch["parent"]]))
        if sum(edges.shape[1] for edges in buffer) >= MAX_HELD_LINKS:
            forest = _spanning_forest(buffer)
            is_last = forest[0] == buffer[-1][0, -1]
            buffer = [forest[:, is_last]]
            yield pa.record_batch(list(forest[:, ~is_last]), ["id", "parent"])
    if buffer:
        yield pa.record_batch(list(_spanning_forest(buffer)), ["id", "parent"])


def _spanning_forest(links: list[np.ndarray]) -> np.ndarray:
    ids, nodes = np.unique(np.hstack(links), return_inverse=True)
    roots = np.arange(len(ids))
    union_sets(roots, *nodes)
    return np.stack([ids, ids[roots]])[:, ids != ids[roots]]


def _unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Return the smallest parent of each id with multiple parents, or a parent and children."""
    parents = forest.selectExpr("parent AS id", "bigint(NULL) AS parent")
    nodes = (
        forest.union(parents)
        .groupBy("id")
        .agg(*aliased_columns(above="min(parent)", ends="count(*)"))
    )
    return nodes.filter("above IS NOT NULL AND ends > 1").drop("ends")
