"""Tests comparing suffix automaton decontamination with a brute-force sliding-window search."""

import hashlib
import math
import random
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staffgauge.llm import decontamination, jobs
from staffgauge.llm.decontamination import (
    OverlapConfig,
    find_contamination,
    remove_contamination,
)
from tests.llm.corpus import index_by_id, documents, generate_words
from tests.support import frame, tuples

ITEM_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(6), OverlapConfig(7, 0.8, automaton_bytes=200)]
)
def test_hits_match_brute_force_search(spark, overlap):
    rng = random.Random(overlap.min_words)
    items = ["".join(rng.choices("abc", k=rng.randrange(4, 18))) for _ in range(25)] + [
        "d"
    ]
    texts = [
        "".join(rng.choices("abcde", [9, 9, 9, 1, 1], k=size % 70))
        for size in range(300)
    ]
    benchmark_df = frame(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    actual = index_by_id(
        find_contamination(
            documents(spark, map(" ".join, texts)), benchmark_df, overlap
        )
    )

    for doc_id, text in enumerate(texts):
        hit_positions = set()
        matched_ids = set()
        longest = 0
        for item_id, item in enumerate(items):
            min_length = min(
                overlap.min_words, math.ceil(overlap.item_coverage * len(item))
            )
            for start in range(len(text)):
                for end in range(
                    start + min_length, min(len(text), start + len(item)) + 1
                ):
                    if text[start:end] in item:
                        hit_positions = hit_positions | set(range(start, end))
                        longest = max(longest, end - start)
                        matched_ids.add(str(item_id))
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(text),
            len(hit_positions),
            sorted(matched_ids),
        )
        assert {
            w for span in row.spans for w in range(span.first_word, span.end_word)
        } == hit_positions
        assert (
            longest
            <= row.longest_match
            <= max(longest, overlap.min_words * bool(hit_positions))
        )


def test_redacts_matched_passages_and_drops_mostly_contaminated_documents(spark):
    item = generate_words(14, 1)
    filler = " ".join(generate_words(200_000, 2))
    passage = ", ".join(item[2:]).upper()
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, "né où"),
        (2, None),
        (3, "?!"),
    ]
    texts = [
        f"😀 {filler} ({passage}) é Né-où?",
        passage,
        " ".join(item[:9]),
        item[9],
        None,
        "",
    ]
    df = documents(spark, texts).selectExpr("*", "'mine' AS spans")
    df = df.union(frame(spark, "a BIGINT, b STRING, c STRING", [(None, "x", None)] * 2))
    cleaned_df = remove_contamination(df, frame(spark, ITEM_SCHEMA, items))
    unchanged_rows = [(doc_id, texts[doc_id], "mine") for doc_id in range(2, 6)]
    redacted_row = (0, f"😀 {filler} ([…]) é […]?", "mine")
    assert tuples(cleaned_df) == [
        *[(None, "x", None)] * 2,
        redacted_row,
        *unchanged_rows,
    ]
    report = (
        find_contamination(df, frame(spark, ITEM_SCHEMA, items))
        .filter("doc_id = 0")
        .first()
    )
    assert (report.n_hit, report.longest_match, report.item_ids) == (14, 12, ["1"])


def test_empty_tables(spark):
    report_df = find_contamination(
        documents(spark, ["some words"]), frame(spark, ITEM_SCHEMA, [])
    )
    assert tuples(report_df.select("n_words", "n_hit", "item_ids")) == [(2, 0, [])]
    assert (
        remove_contamination(
            documents(spark, []), frame(spark, ITEM_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )


def test_multi_pass_search_materializes_hits_without_text(
    spark, as_if_large, monkeypatch
):
    materialize_spy = Mock(wraps=decontamination.materialize)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [" ".join(generate_words(12, seed)) for seed in range(6)]
    df = documents(spark, [*[" and ".join(items)] * 3, items[0], "clean", None])
    benchmark_df = frame(spark, ITEM_SCHEMA, enumerate(items))
    multi_pass_df = find_contamination(
        df, benchmark_df, OverlapConfig(automaton_bytes=150)
    )
    assert tuples(multi_pass_df) == tuples(find_contamination(df, benchmark_df))
    assert materialize_spy.call_count == 2
    for (hits_df,), _ in materialize_spy.call_args_list:
        assert hits_df.count() <= 2 and "string" not in dict(hits_df.dtypes).values()


def test_report_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    items = pa.table({"item_id": [9, 10, 11], "text": ["one two", "two three", "four"]})
    pq.write_table(items, tmp_path / "benchmark.parquet")
    texts = pa.table({"doc_id": [1], "text": ["Zero, ONE two three"]})
    pq.write_table(texts, tmp_path / "documents.parquet")
    digest = hashlib.sha256(b"10,9").hexdigest()
    report_df = jobs.benchmark_decontamination(spark, str(tmp_path))
    assert tuples(report_df) == [(1, 4, 3, 2, digest, True)]
