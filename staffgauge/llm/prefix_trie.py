"""Prefix trie over conversations, used to measure the savings from prefix sharing.

Text is read once and never shuffled. Turns are dictionary-encoded, and the resulting arrays of turn
ids are range-partitioned and sorted. Each task splits its partition into shards of bounded size and
builds a ternary search tree per shard. A common prefix or a heavily duplicated conversation simply
spans several shards. Only prefixes of a shard's first and last key can span shards, and these
*boundary nodes* are merged afterwards.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from staffgauge.functions.expressions import aliased_columns, with_columns
from staffgauge.llm.frames import prepare_for_join
from staffgauge.llm.ternary_tree import TurnSequence, TernaryTree
from staffgauge.storage import materialize

NODE_KEYS = ["conv_id", "depth"]
NODE_METRICS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

# Salt the dictionary join key to avoid skew from frequent turns.
_NUM_SALTS = 1024
_DIGESTS_PER_BATCH = 10_000

_ROLE = "coalesce(role, '')"
_TEXT = "coalesce(text, '')"
_DIGEST = (
    f"unhex(left(sha2(concat(octet_length({_ROLE}), ':', {_ROLE}, {_TEXT}), 256), 32))"
)

_SHARD_NODES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("shard", *NODE_KEYS, "parent_conv_id", *NODE_METRICS, "size"), pa.int64()
        ),
        **dict.fromkeys(("path", "parent_path"), pa.binary()),
        "ends": pa.list_(pa.int64()),
    }
)


class PrefixTrie(NamedTuple):
    """A trie of turn prefixes, each keyed by its smallest member ``conv_id`` and its ``depth``.

    ``nodes`` holds each node's ``parent_conv_id``, member count ``n_convs`` and ``n_children``,
    plus the subtree totals ``n_leaves`` and ``saved_tokens``. The latter counts the UTF-8 bytes of
    text saved by storing each node's last turn only once.

    ``ends`` lists the ``members`` that end at each node, in ascending chunks of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    log: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 100_000
) -> PrefixTrie:
    """Build a trie from a log's ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

    Turns are equal when role and text match, with nulls treated as empty. The full text is compared
    using a SHA-256 digest truncated to 128 bits. Turns are ordered by ``turn``, nulls first, with
    ties broken by digest. Duplicate rows count as extra turns. Rows with a null ``conv_id`` are
    dropped.

    Ids in ``conversations`` that are missing from the log have no turns and end at the root, whose
    parent is null. If there are no conversations, the trie has no nodes, not even a root.

    Each shard holds about ``shard_turns`` turns, which doesn't affect the result. An encoded
    conversation is never split across shards.
    """
    encoded = _encoded(log, conversations)
    partitioned = encoded.repartitionByRange("turn_ids", "conv_id")
    ordered = partitioned.sortWithinPartitions("turn_ids", "conv_id")
    build_nodes = partial(_build_shard_nodes, shard_turns)
    shard_nodes = materialize(
        ordered.mapInArrow(build_nodes, from_arrow_schema(_SHARD_NODES_SCHEMA))
    )

    boundary_nodes = shard_nodes.where("path IS NOT NULL").drop("ends")
    spans = boundary_nodes.groupBy("path").agg(
        *aliased_columns(smallest="min(conv_id)", last_shard="max(shard)")
    )
    boundary_nodes = materialize(boundary_nodes.join(spans, "path"))
    # Include shard in the join key to avoid skew from boundary nodes with many children.
    canonical_ids = prepare_for_join(boundary_nodes.select("shard", "path", "smallest"))

    merged = _merge_boundary_nodes(boundary_nodes)
    nodes = shard_nodes.where("path IS NULL").select(merged.columns).union(merged)
    parent_ids = canonical_ids.withColumnRenamed("path", "parent_path")
    nodes = nodes.join(parent_ids, ["shard", "parent_path"], "left")
    ends = shard_nodes.where("ends IS NOT NULL").join(
        canonical_ids, ["shard", "path"], "left"
    )
    return PrefixTrie(
        nodes.selectExpr(
            *NODE_KEYS,
            "coalesce(smallest, parent_conv_id) AS parent_conv_id",
            *NODE_METRICS,
        ),
        ends.selectExpr(
            "coalesce(smallest, conv_id) AS conv_id", "depth", "ends AS members"
        ),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated ids ending there.

    Hashing is sequential, so each node's chunks are streamed through the digest in ascending order.
    """
    ids_csv_expr = "binary(array_join(cast(members AS ARRAY<STRING>), ',')) AS listed"
    chunks = trie.ends.selectExpr(
        *NODE_KEYS, ids_csv_expr, "members[0] AS first"
    ).repartition(*NODE_KEYS)
    ordered = chunks.sortWithinPartitions(*NODE_KEYS, "first").drop("first")
    digests = ordered.mapInArrow(
        _compute_end_digests, "conv_id BIGINT, depth BIGINT, ends_sha256 STRING"
    )
    joined = trie.nodes.join(digests, NODE_KEYS, "left")
    return with_columns(joined, ends_sha256="coalesce(ends_sha256, sha2('', 256))")


def with_last_turns(trie: PrefixTrie, log: DataFrame) -> DataFrame:
    """Return the nodes with their last turn's ``role`` and ``text`` from the trie's source ``log``.

    The result is the log with shared prefixes deduplicated, so its total text size is smaller by
    the root's ``saved_tokens``. A conversation is the path from the root to the node that lists it
    in ``ends``. Both columns are null for the root, and empty where the log has a null. Turn
    positions are computed on digests, so text is shuffled only once, on evenly distributed keys.
    """
    key_columns = aliased_columns(
        conv_id="bigint(conv_id)", said=f"struct(turn, {_DIGEST} AS digest)"
    )
    content_columns = aliased_columns(role=_ROLE, text=_TEXT)
    turns = log.where("conv_id IS NOT NULL").select(*key_columns, *content_columns)
    turn_keys = ["conv_id", "said"]
    depth_expr = (
        "bigint(row_number() OVER (PARTITION BY conv_id ORDER BY said)) AS depth"
    )
    keyed_nodes = trie.nodes.join(
        turns.selectExpr(*turn_keys, depth_expr), NODE_KEYS, "left"
    )
    nodes_with_text = keyed_nodes.join(
        turns.dropDuplicates(turn_keys), turn_keys, "left"
    )
    return nodes_with_text.select(*trie.nodes.columns, "role", "text")


def _encoded(log: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Dictionary-encode turns, returning ordered ``turn_ids`` and ``sizes`` per ``conv_id``."""
    turn_columns = aliased_columns(
        conv_id="bigint(conv_id)",
        digest=_DIGEST,
        size=f"octet_length({_TEXT})",
        salt=f"pmod(hash(conv_id, turn), {_NUM_SALTS})",
    )
    turns = materialize(log.where("conv_id IS NOT NULL").select("turn", *turn_columns))
    distinct_turns = turns.groupBy("digest").agg(
        *aliased_columns(salts="collect_set(salt)")
    )
    # Materialize so that the generated ids stay stable across task retries.
    dictionary = materialize(
        with_columns(distinct_turns, turn_id="monotonically_increasing_id()")
    )
    salted_dictionary = dictionary.selectExpr(
        "digest", "explode(salts) AS salt", "turn_id"
    )
    encoded_turns = turns.join(salted_dictionary.hint("merge"), ["digest", "salt"])
    turn_structs = encoded_turns.selectExpr(
        "conv_id", "struct(turn, digest, turn_id, size) AS said"
    )
    if conversations is not None:
        conv_ids = conversations.where("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id) AS conv_id"
        )
        turn_structs = turn_structs.unionByName(conv_ids, allowMissingColumns=True)
    sequences = turn_structs.groupBy("conv_id").agg(
        *aliased_columns(said="sort_array(collect_list(said))")
    )
    return sequences.selectExpr(
        "conv_id", "said.turn_id AS turn_ids", "said.size AS sizes"
    )


def _build_shard_nodes(
    shard_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of trie nodes per shard, assigning shard ids in key order."""
    first_shard = TaskContext.get().partitionId() << 32
    for shard, sequences in enumerate(
        _iter_shards(_rows(batches), shard_turns), first_shard
    ):
        nodes = TernaryTree(sequences).nodes()
        yield pa.record_batch(
            {**nodes, "shard": [shard] * len(nodes["depth"])}, _SHARD_NODES_SCHEMA
        )


def _iter_shards(
    conversations: Iterator[tuple], shard_turns: int
) -> Iterator[list[TurnSequence]]:
    sequences, shard_size = [], 0
    for conv_id, turn_ids, sizes in conversations:
        if not sequences or sequences[-1].turn_ids != turn_ids:
            sequences.append(TurnSequence(turn_ids, sizes, []))
            shard_size += len(turn_ids)
        sequences[-1].members.append(conv_id)
        shard_size += 1
        if shard_size >= shard_turns:
            yield sequences
            sequences, shard_size = [], 0
    if sequences:
        yield sequences


def _merge_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Merge per-shard partial aggregates into one row per boundary node.

    A node counts as a child, as a leaf if it is one, and as storing its text only in its last
    shard. Nodes that continue into a later shard form a single path from the root, so double
    counting is corrected with cumulative sums up that path.
    """

    def overcount_expr(value: str) -> str:
        continues = "shard < last_shard"
        window_spec = "PARTITION BY shard ORDER BY depth DESC"
        return (
            f"if({continues}, sum(if({continues}, {value}, 0)) OVER ({window_spec}), 0)"
        )

    adjusted = with_columns(
        boundary_nodes,
        n_children=f"n_children - int({overcount_expr('1')} > 1)",
        n_leaves=f"n_leaves - {overcount_expr('int(n_children = 0)')}",
        saved_tokens=f"saved_tokens + {overcount_expr('size')}",
    )
    return adjusted.groupBy("path", "parent_path", "depth").agg(
        *aliased_columns(
            shard="max(shard)",
            conv_id="min(conv_id)",
            parent_conv_id="min(parent_conv_id)",
        ),
        *aliased_columns(**{metric: f"sum({metric})" for metric in NODE_METRICS}),
    )


def _compute_end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple]) -> str:
        digest = hashlib.sha256(next(chunks)[-1])
        for *_, ids_csv in chunks:
            digest.update(b"," + ids_csv)
        return digest.hexdigest()

    digests = (
        (*node_key, hash_chunks(chunks))
        for node_key, chunks in groupby(_rows(batches), itemgetter(0, 1))
    )
    for batch in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch))), [*NODE_KEYS, "ends_sha256"]
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
