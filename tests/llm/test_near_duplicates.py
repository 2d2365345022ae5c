"""Tests for SuperMinHash signatures and for near-duplicate groups against an all-pairs baseline."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from staffgauge.llm import superminhash
from staffgauge.llm.batches import sizes_to_offsets
from staffgauge.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    index_by_id,
    documents,
    generate_words,
    reference_connected_components,
)
from tests.support import frame, tuples


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def assert_matches_brute_force(spark, texts, config):
    shingle_sets = [shingles(t, config.shingle_words) for t in texts]
    threshold_pct = 100 * config.similarity
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= round(threshold_pct) * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    actual_df = group_near_duplicates(documents(spark, texts), config).drop("n_rows")
    assert tuples(actual_df) == [
        (i, len(s), roots[i], roots[i] == i) for i, s in enumerate(shingle_sets)
    ]
    return roots


def apply_random_edits(words, num_edits, seed):
    words = list(words)
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed % 3}"
    return " ".join(words)


def test_early_stopping_matches_minima_over_full_permutations():
    sizes = [0, 1, 2, 7, 60, 900]
    elements = np.random.default_rng(0).integers(0, 2**64, sum(sizes), np.uint64)
    singleton_signatures = superminhash.signatures(
        elements, np.arange(len(elements) + 1), 32
    )
    assert (np.sort(singleton_signatures >> 32) == np.arange(32)).all()
    offsets = sizes_to_offsets(sizes)
    expected = [
        part.min(axis=0, initial=2**64 - 1)
        for part in np.split(singleton_signatures, offsets[1:-1])
    ]
    assert (superminhash.signatures(elements, offsets, 32) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (1500, 40), np.uint64)
    left, right = (
        superminhash.signatures(part.ravel(), np.arange(1501) * 30, 128)
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.65 * 0.25 / 128


def test_handles_edge_case_texts_and_pairs_at_similarity_threshold(spark):
    words = generate_words(22, 1)
    long_doc = generate_words(200_000, 2)
    texts = [
        *(
            None,
            "",
            " \t\n",
            "",
            "Yes",
            "yes ",
            "yes no",
            "YES\vNO",
            "É",
            "é",
            "a\u00a0b",
            "a b",
        ),
        *(" ".join(words[:count]) for count in (22, 19, 16)),
        *(
            "ha " * 3,
            "ha " * 500,
            " ".join(long_doc),
            apply_random_edits(long_doc, 2000, 1),
            " ".join(long_doc[:150_000]),
        ),
    ]
    roots = assert_matches_brute_force(spark, texts, NearDuplicateConfig(3, 0.85))
    assert [roots[i] for i in (3, 5, 9, 13, 14, 16, 18, 19)] == [
        3,
        4,
        9,
        12,
        14,
        15,
        17,
        19,
    ]


def test_skewed_buckets_do_not_drop_matching_pairs(spark, as_if_large):
    base = generate_words(120, 1)
    passage = generate_words(80, 2)
    chain = generate_words(400, 3)
    texts = [apply_random_edits(base, 1 + seed % 4, seed) for seed in range(150)]
    texts += [
        " ".join(passage + generate_words(14, 10 + seed // 2) + [str(seed)])
        for seed in range(40)
    ]
    texts += [" ".join(passage + generate_words(30, 100 + seed)) for seed in range(40)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [texts[3]] * 130
    random.Random(0).shuffle(texts)
    roots = assert_matches_brute_force(
        spark, texts, NearDuplicateConfig(tile_load=3000)
    )
    assert 60 < len(set(roots.values())) < 200


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(100, 1))
    rows = [
        (text, 1, 7),
        (text, 1, 7),
        (text + " more", 2, 8),
        ("a", 3, 1),
        ("b", 3, 1),
    ]
    rows += [(None, 4, None), (None, 5, None), (text, None, 9)]
    df = frame(spark, "text STRING, doc_id BIGINT, kept INT", rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    passthrough_by_id = {
        doc_id: row.kept for doc_id, row in index_by_id(deduplicated_df).items()
    }
    assert passthrough_by_id == {1: 7, 3: 1, 4: None, 5: None, None: 9}


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="similarity"):
        NearDuplicateConfig(similarity=0)
    with pytest.raises(ValueError, match="too short"):
        superminhash.band_width(0.1, 8, 1e-6)
