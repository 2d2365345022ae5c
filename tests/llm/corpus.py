"""Helpers for testing with small synthetic corpora."""

import random

import pyarrow as pa

from tests.support import frame


def documents(spark, texts, first_id=0):
    """Create a DataFrame of texts with sequential document IDs."""
    return frame(spark, "doc_id BIGINT, text STRING", enumerate(texts, first_id))


def make_text_chunk(texts):
    """Encode texts as the Arrow binary array that a task receives."""
    return pa.array([text.encode() for text in texts], pa.binary())


def generate_words(count, seed, vocabulary=3000):
    """Generate a list of synthetic words, deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=count)
    return ["w" + str(word_id).translate(_DIGITS_TO_LETTERS) for word_id in word_ids]


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioulmnrs")


def index_by_id(df, key="doc_id"):
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_connected_components(node_ids, edges):
    """Map each node to the minimum ID in its connected component using naive set merging."""
    components = {node: {node} for node in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_cache_collision_texts(chunk_bytes):
    """Return two texts, one chunk apart, sharing a synthetic word whose two cache slots collide."""
    return [
        "the atzom sat on a mat".ljust(chunk_bytes),
        "atzom and the unheard-of dog sat down",
    ]
