"""Tests comparing byte-pair encoding and decoding with the tokenizers library."""

import hashlib
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staffgauge.llm import bpe, jobs, piece_cache, pieces
from staffgauge.llm.batches import CHUNK_BYTES
from tests.llm.corpus import (
    index_by_id,
    make_text_chunk,
    documents,
    generate_words,
    make_cache_collision_texts,
)
from tests.support import frame, read_sample_table, tuples

# Synthetic edge cases for normalization and pre-tokenization, some deliberately malformed.
FRAGMENTS = [
    *"aZ'.,-!|<>_07 \t\n\r\v\f\x00\x1c\x85\xa0\u2003\u200b\u0301\u0338\ufeffİßΣ½中😀\u1100\u1161",
    *(
        "'s",
        "'LL",
        "e\u0301",
        "=\u0338",
        "the",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\ua7cb",
    ),
]


def edge_case_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 25))) for _ in range(1500)
    ]
    return [
        None,
        "",
        " ",
        "same",
        "same",
        "ab" * 40_000,
        "!" * 999,
        "word " * 250_000,
        *random_texts,
    ]


def load_reference_tokenizer(name):
    return pieces.load_tokenizer(pieces.read_tokenizer(name))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_match_reference_tokenizer(spark, name):
    texts = edge_case_texts()
    tokenizer = load_reference_tokenizer(name)
    df = documents(spark, texts).selectExpr("*", "'old' AS ids", "1 AS decoded")
    actual = index_by_id(bpe.decode_ids(bpe.encode_texts(df, name), name))
    cached = index_by_id(pieces.tokenize(df, name, end_id=1))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id].ids == ids, text
        assert actual[doc_id].decoded == tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert cached[doc_id].ids == [*ids, 1]


def test_round_trip_report_includes_digests(spark, tiny_dir):
    tokenizer = load_reference_tokenizer(jobs.TOKENIZER)
    expected = []
    for row in read_sample_table(tiny_dir, "documents").to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert tuples(jobs.bpe_round_trip(spark, tiny_dir)) == sorted(expected)


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    ids = load_reference_tokenizer(jobs.TOKENIZER).encode("Grüße, Welt").ids
    df = frame(
        spark, "doc_id INT, ids ARRAY<INT>", [(0, [-1, None, *ids, 10**6]), (1, None)]
    )
    decoded_df = bpe.decode_ids(df, jobs.TOKENIZER, readable=True)
    assert tuples(decoded_df.drop("ids")) == [(0, "grüße , welt "), (1, "")]


def test_empty_table(spark):
    encoded_df = bpe.encode_texts(documents(spark, []), jobs.TOKENIZER)
    assert bpe.decode_ids(encoded_df, jobs.TOKENIZER).collect() == []


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2)),
    st.lists(st.tuples(*[st.integers(0, 8)] * 2), unique=True),
)
def test_rank_array_merge_matches_heap_merge(symbols, merges):
    merge_table = {pair: rank for rank, pair in enumerate(merges)}, list(
        range(3, 3 + len(merges))
    )
    assert bpe.merge_short(symbols, *merge_table) == bpe.merge_long(
        symbols, *merge_table
    )


def test_pieces_are_cached_and_frequent_pieces_survive_eviction(monkeypatch):
    cache_misses = []
    config = json.loads(pieces.read_tokenizer(jobs.TOKENIZER))

    def encode_as_lengths(texts):
        cache_misses.extend(texts)
        return [[len(text)] for text in texts]

    monkeypatch.setattr(piece_cache, "SLOTS", 64)
    encoder = pieces.PieceEncoder(config, 99, encode_as_lengths)
    assert encoder(make_text_chunk(["to be, or", "be"]))[0].tolist() == [2, 2, 1, 2, 2]
    encoder(make_text_chunk(["or to be"]))
    assert cache_misses == ["to", "be", ",", "or"]
    for seed in range(20):
        words = ["be", *generate_words(300, seed, vocabulary=10**6)]
        assert encoder(make_text_chunk([" ".join(words)]))[0].tolist() == list(
            map(len, words)
        )
    encoder(make_text_chunk(["to be"]))
    assert (cache_misses.count("be"), cache_misses.count("to")) == (1, 2)


def test_cache_slot_collision_does_not_affect_other_words(spark):
    texts = make_cache_collision_texts(CHUNK_BYTES)
    tokenizer = load_reference_tokenizer(jobs.TOKENIZER)
    df = documents(spark, texts).coalesce(1)
    actual = index_by_id(bpe.encode_texts(df, jobs.TOKENIZER, and_decode=True))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text.strip(), add_special_tokens=False).ids
        assert actual[doc_id].ids == ids
        assert actual[doc_id].decoded == tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_rejects_unsupported_options(spark, tmp_path):
    config = json.loads(pieces.read_tokenizer(jobs.TOKENIZER))
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode_texts(documents(spark, []), str(tmp_path / "other.json"))
