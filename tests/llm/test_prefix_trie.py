"""Tests for the prefix trie against brute-force prefix enumeration. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from staffgauge.llm import jobs
from staffgauge.llm.prefix_trie import (
    build_prefix_trie,
    with_end_digests,
    with_last_turns,
)
from staffgauge.llm.ternary_tree import TurnSequence, TernaryTree
from tests.support import frame, read_sample_table, tuples

CHAT_LOG_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def make_chat_log(spark, chats):
    rows = [
        (n, 3 * i, *turn) for n, chat in chats.items() for i, turn in enumerate(chat)
    ]
    return frame(spark, CHAT_LOG_SCHEMA, random.Random(0).sample(rows, len(rows)))


def reference_trie_nodes(chats):
    members = defaultdict(list)
    leaves = Counter()
    saved = Counter()
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            members[tuple(chat[:depth])].append(conv_id)
    children = Counter(prefix[:-1] for prefix in members if prefix)
    for prefix, ids in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )

    def build_node(prefix, ids):
        end_ids = ",".join(
            str(member) for member in ids if len(chats[member]) == len(prefix)
        )
        stats = len(ids), children[prefix], leaves[prefix], saved[prefix]
        parent = members[prefix[:-1]][0] if prefix else None
        return (
            ids[0],
            len(prefix),
            parent,
            *stats,
            hashlib.sha256(end_ids.encode()).hexdigest(),
        )

    return sorted(build_node(*entry) for entry in members.items())


@pytest.mark.parametrize("shard_turns", [1, 17, 100_000])
def test_nodes_are_independent_of_shard_size(spark, as_if_large, shard_turns):
    rng = random.Random(shard_turns)
    turns = [("user", "a"), ("user", "é😀"), ("assistant", "a")]
    ids = rng.sample(range(-300, 3000), 450)
    chats = {conv_id: rng.choices(turns, k=rng.randrange(7)) for conv_id in ids}
    chats |= dict.fromkeys(ids[:150], turns) | dict.fromkeys(ids[150:200], turns * 3)
    conv_ids_df = frame(spark, "conv_id INT", [(None,), *zip(ids)])
    trie = build_prefix_trie(make_chat_log(spark, chats), conv_ids_df, shard_turns)
    assert tuples(with_end_digests(trie)) == reference_trie_nodes(chats)
    groups = [row.members for row in trie.ends.collect()]
    assert sorted(sum(groups, [])) == sorted(ids) and max(map(len, groups)) <= min(
        shard_turns, 149
    )


def test_median_insertion_balances_search_trees():
    tree = TernaryTree([TurnSequence([7, i], [1, 1], [i]) for i in range(1023)])
    level, height = [tree.equal[tree.equal[0]]], 0
    while level:
        level = [
            side[node]
            for node in level
            for side in (tree.lower, tree.higher)
            if side[node]
        ]
        height += 1
    assert height == 10


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "é" * 500_000
    rows = [
        *[(1, 0, "user", long_text), (1, None, None, None), *[(1, 1, "a", "b")] * 2],
        *[
            (2, -4, "", ""),
            (2, 9, "user", long_text),
            (2, 10, "ab", None),
            (None, 0, "user", "lost"),
        ],
        *[(3, 0, None, ""), (3, 1, "user", long_text + "!")],
        *[
            (4, 0, "user", "x"),
            (4, 0, "user", "y"),
            (5, 2, "user", "y"),
            (5, 2, "user", "x"),
        ],
    ]
    log = frame(spark, CHAT_LOG_SCHEMA, rows).selectExpr(
        "*", "1 AS depth", "'x' AS digest", "2 AS size"
    )
    prefix = [("", ""), ("user", long_text)]
    tied = [("user", "x"), ("user", "y")]
    chats = {1: prefix + [("a", "b")] * 2, 2: prefix + [("ab", "")], 4: tied, 5: tied}
    chats[3] = [("", ""), ("user", long_text + "!")]
    assert tuples(
        with_end_digests(build_prefix_trie(log, log))
    ) == reference_trie_nodes(chats)


def test_conversations_can_be_reconstructed_from_last_turns(spark, as_if_large):
    rng = random.Random(5)
    turns = [("user", "a"), ("user", "é😀"), ("assistant", "a"), ("", "")]
    chats = {
        conv_id: rng.choices(turns, k=rng.randrange(1, 6)) for conv_id in range(120)
    }
    chats |= dict.fromkeys(range(40), [*turns, ("user", "x" * 100_000)])
    edge_cases = [
        (200, None, None, None),
        *[(200, 1, "user", "a")] * 2,
        (None, 0, "user", "lost"),
    ]
    log = (
        make_chat_log(spark, chats)
        .union(frame(spark, CHAT_LOG_SCHEMA, edge_cases))
        .selectExpr("*", "1 depth", "2 said")
    )
    chats[200] = [("", ""), *[("user", "a")] * 2]
    trie = build_prefix_trie(log, shard_turns=17)
    rows = with_last_turns(trie, log).collect()
    nodes = {(row.conv_id, row.depth): row for row in rows}

    def get_path(conv_id, depth):
        row = nodes[conv_id, depth]
        return (
            [*get_path(row.parent_conv_id, depth - 1), (row.role, row.text)]
            if depth
            else []
        )

    assert {
        n: get_path(*node) for *node, members in trie.ends.collect() for n in members
    } == chats
    log_bytes = sum(len(text.encode()) for chat in chats.values() for _, text in chat)
    trie_bytes = sum(len(row.text.encode()) for row in rows if row.depth)
    root = nodes[0, 0]
    assert (root.role, root.text, root.saved_tokens) == (
        None,
        None,
        log_bytes - trie_bytes,
    )


def test_last_turns_use_same_tie_break_as_trie(spark):
    tied = [(0, 0, "user", text) for text in "abcdef"]
    log = frame(
        spark,
        CHAT_LOG_SCHEMA,
        [*tied, *((n, *row[1:]) for n, row in enumerate(tied, 1))],
    )
    trie = build_prefix_trie(log)
    [shared_node] = (
        with_last_turns(trie, log).filter("depth = 1 AND n_convs = 2").collect()
    )
    [[[member]]] = (
        trie.ends.filter("conv_id = 0 AND depth = 1").select("members").collect()
    )
    assert shared_node.text == tied[member - 1][-1]


def test_very_long_conversations(spark):
    chat = [("user", "ab")] * 20_000
    nodes = build_prefix_trie(
        make_chat_log(spark, {1: chat, 2: chat[:15_000]}), shard_turns=1000
    ).nodes
    assert nodes.count() == 20_001
    assert tuples(nodes.filter("depth = 0")) == [(1, 0, None, 2, 1, 1, 30_000)]


def test_empty_log_has_root_only_if_conversations_exist(spark):
    assert (
        with_end_digests(build_prefix_trie(frame(spark, CHAT_LOG_SCHEMA, []))).collect()
        == []
    )
    trie = build_prefix_trie(
        frame(spark, CHAT_LOG_SCHEMA, []), frame(spark, "conv_id BIGINT", [(9,), (10,)])
    )
    assert tuples(with_end_digests(trie)) == reference_trie_nodes({9: [], 10: []})
    last_turns_df = with_last_turns(trie, frame(spark, CHAT_LOG_SCHEMA, []))
    assert tuples(last_turns_df.select("depth", "role", "text")) == [(0, None, None)]


def test_sample_log_matches_reference(spark, tiny_dir):
    chats = defaultdict(list)
    for row in read_sample_table(tiny_dir, "conversations").sort_by("turn").to_pylist():
        chats[row["conv_id"]].append((row["role"], row["text"]))
    assert tuples(
        jobs.conversation_prefix_trie(spark, tiny_dir)
    ) == reference_trie_nodes(chats)
