"""A ternary search tree over sequences of turn ids (Bentley and Sedgewick, SODA 1997)."""

import hashlib
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class TurnSequence(NamedTuple):
    """A sequence of turn ids, the size of each turn, and the conversations matching it exactly."""

    turn_ids: list[int]
    sizes: list[int]
    members: list[int]


class TernaryTree:
    """A prefix tree over sorted, distinct keys.

    Node 0 is the root (the empty prefix), and a link value of 0 is a null pointer. ``equal`` links
    a prefix to a binary search tree of its children, connected by ``lower`` and ``higher``. The
    median key of each range is inserted first, so following a sibling link halves the remaining
    keys. All operations are iterative because conversations can be arbitrarily long.
    """

    def __init__(self, keys: Sequence[TurnSequence]):
        self.turn_ids, self.sizes = [-1], [0]
        self.lower = [0]
        self.equal = [0]
        self.higher = [0]
        self._keys = keys
        self._last_nodes = [0] * len(keys)
        for index in _median_first_order(len(keys)):
            self._last_nodes[index] = self._insert(keys[index])

    def nodes(self) -> dict[str, list]:
        """Return per-node statistics in columnar form, counting only this tree's keys.

        Prefixes of the first or last key may also occur in other trees, so they get a ``path``
        that identifies them across trees. ``ends`` lists the conversations that end at each node.
        """
        num_nodes, (order, parents, depths) = len(self.turn_ids), self._traverse()
        conv_counts, child_counts, leaf_counts, saved_tokens = (
            [0] * num_nodes for _ in range(4)
        )
        min_conv_ids = [math.inf] * num_nodes
        ends = [None] * num_nodes
        for node, (_, _, members) in zip(self._last_nodes, self._keys):
            ends[node], conv_counts[node], min_conv_ids[node] = (
                members,
                len(members),
                min(members),
            )
        for node in reversed(order):
            leaf_counts[node] = leaf_counts[node] or 1
            saved_tokens[node] += (conv_counts[node] - 1) * self.sizes[node]
            if node:
                parent = parents[node]
                child_counts[parent] += 1
                conv_counts[parent] += conv_counts[node]
                leaf_counts[parent] += leaf_counts[node]
                saved_tokens[parent] += saved_tokens[node]
                min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
        paths = self._outer_paths(parents)
        return {
            "conv_id": min_conv_ids,
            "depth": depths,
            "parent_conv_id": [None, *(min_conv_ids[parent] for parent in parents[1:])],
            "n_convs": conv_counts,
            "n_children": child_counts,
            "n_leaves": leaf_counts,
            "saved_tokens": saved_tokens,
            "size": self.sizes,
            "path": paths,
            "parent_path": [None, *(paths[parent] for parent in parents[1:])],
            "ends": ends,
        }

    def _insert(self, key: TurnSequence) -> int:
        turn_ids = self.turn_ids
        lower = self.lower
        equal = self.equal
        higher = self.higher
        node = 0
        for turn_id, size in zip(key.turn_ids, key.sizes):
            links, prev_node = equal, node
            while (node := links[prev_node]) and turn_ids[node] != turn_id:
                links = lower if turn_id < turn_ids[node] else higher
                prev_node = node
            if not node:
                links[prev_node] = node = len(turn_ids)
                turn_ids.append(turn_id)
                self.sizes.append(size)
                for link_array in (lower, equal, higher):
                    link_array.append(0)
        return node

    def _traverse(self) -> tuple[list[int], list[int], list[int]]:
        """Return the nodes in preorder, along with each node's parent and depth."""
        parents = [0] * len(self.turn_ids)
        depths = [0] * len(self.turn_ids)
        order, stack = [], [(0, 0, 0)]
        while stack:
            node, parent, depth = stack.pop()
            order.append(node)
            parents[node], depths[node] = parent, depth
            for sibling in filter(None, (self.lower[node], self.higher[node])):
                stack.append((sibling, parent, depth))
            if child := self.equal[node]:
                stack.append((child, node, depth + 1))
        return order, parents, depths

    def _outer_paths(self, parents: list[int]) -> list[bytes | None]:
        paths = [b"", *[None] * (len(parents) - 1)]
        for node in (self._last_nodes[0], self._last_nodes[-1]):
            unhashed_nodes = []
            while paths[node] is None:
                unhashed_nodes.append(node)
                node = parents[node]
            for node in reversed(unhashed_nodes):
                hash_input = paths[parents[node]] + self.turn_ids[node].to_bytes(8)
                paths[node] = hashlib.blake2b(hash_input, digest_size=16).digest()
        return paths


def _median_first_order(num_keys: int) -> Iterator[int]:
    stack = [(0, num_keys)]
    while stack:
        start, end = stack.pop()
        if start < end:
            yield (middle := (start + end) // 2)
            stack += [(start, middle), (middle + 1, end)]
