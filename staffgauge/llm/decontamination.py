"""Detect and remove benchmark passages from a corpus.

Each worker builds a suffix automaton from the benchmark items and streams document words through
it. The corpus is never materialized. It is shuffled at most once, and only when a multi-pass
benchmark produces too many matches to broadcast.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, make_valid_utf8

from staffgauge.llm.automaton import BenchmarkAutomaton, normalised_words
from staffgauge.llm.batches import (
    Words,
    sizes_to_offsets,
    flatten_binary_array,
    broadcast_factory,
    text_udf,
)
from staffgauge.llm.frames import expand_struct, broadcast_if_small, temp_column_name
from staffgauge.llm.spans import replace_spans
from staffgauge.storage import materialize

# The ellipsis counts as a word, so the text on both sides of a removed span can't form a new match.
GAP_MARKER = "[…]"

_TEXT_HASH = "struct(xxhash64(1, text), xxhash64(2, text))"
_MATCHES_SCHEMA = """STRUCT<
    n_words: BIGINT, n_hit: BIGINT, longest_match: BIGINT, item_ids: ARRAY<STRING>,
    spans: ARRAY<STRUCT<start: INT, end: INT, first_word: INT, end_word: INT>>
>"""


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for treating a match as contamination.

    A match qualifies if it has at least ``min_words`` words or covers the fraction
    ``item_coverage`` of an item. Each automaton is built from about ``automaton_bytes`` of item
    text and uses roughly 30 times that much worker memory. A larger benchmark takes multiple passes
    over the corpus, with the same result.
    """

    min_words: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "A match needs a word, and the coverage must lie in (0, 1]"
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_words`` is the word count, ``n_hit`` the number of words in qualifying matches, and
    ``longest_match`` the word count of the longest one. ``spans`` holds the contiguous matched
    ranges as zero-based, end-exclusive code point and word offsets. ``item_ids`` lists the matched
    items as sorted strings.

    Null text in either input has no words. Item ids are deduplicated, and items with a null id are
    matched but not listed. Texts are never truncated. All rows are preserved, including duplicates,
    as are all columns not overwritten by a result column. Empty input returns an empty DataFrame,
    and an empty benchmark matches nothing.
    """
    matches_col = temp_column_name()
    return expand_struct(
        _scan_for_matches(documents, benchmark, config, matches_col), col(matches_col)
    ).drop(matches_col)


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    max_coverage: float = 0.5,
) -> DataFrame:
    """Replace each span that :func:`find_contamination` detects in ``text`` with ``GAP_MARKER``.

    Documents whose fraction of matched words exceeds ``max_coverage`` are dropped. Rows without
    matches, including those with null or empty text, are unchanged.
    """
    matches_col = temp_column_name()
    scanned_df = _scan_for_matches(documents, benchmark, config, matches_col)
    filtered_df = scanned_df.filter(
        f"{matches_col}.n_hit <= {max_coverage} * {matches_col}.n_words"
    )
    cleaned_text_expr = replace_spans("text", f"{matches_col}.spans", GAP_MARKER)
    return filtered_df.withColumn("text", expr(cleaned_text_expr)).drop(matches_col)


def _scan_for_matches(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig, name: str
) -> DataFrame:
    items_df = benchmark.filter("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id", "binary(make_valid_utf8(text)) AS text"
    )
    items_df = items_df.distinct()
    total_bytes = items_df.selectExpr(
        "nvl(sum(length(text) + nvl(length(item_id), 0)), 0)"
    ).first()[0]
    num_passes = max(1, math.ceil(total_bytes / config.automaton_bytes))
    shard_expr = f"pmod(xxhash64(item_id, text), {num_passes})"
    *previous_shards, last_shard = (
        items_df.filter(f"{shard_expr} = {shard_id}") for shard_id in range(num_passes)
    )
    with_previous_df = _with_previous_matches(documents, previous_shards, config, name)
    return with_previous_df.withColumn(
        name, _find_matches(last_shard, config, col(name))
    )


def _with_previous_matches(
    documents: DataFrame, shares: list[DataFrame], config: OverlapConfig, name: str
) -> DataFrame:
    """Run one pass per benchmark shard in ``shares`` and add the matches as column ``name``.

    Each pass materializes only its matches, keyed by text hash. A single join adds them all back
    to the documents.
    """
    null_matches = lit(None).cast(f"ARRAY<{_MATCHES_SCHEMA}>")
    join_key = temp_column_name()
    if not shares:
        return documents.withColumn(name, null_matches)

    def find_shard_matches(shard_df: DataFrame) -> DataFrame:
        scanned_df = documents.select(
            "text", _find_matches(shard_df, config, null_matches).alias(name)
        )
        matches_df = scanned_df.filter(f"{name}.n_hit > 0").selectExpr(
            f"{_TEXT_HASH} AS {join_key}", name
        )
        return materialize(matches_df.distinct())

    matches_df = reduce(DataFrame.union, map(find_shard_matches, shares))
    num_entries = matches_df.selectExpr(
        f"nvl(sum(size({name}.spans) + size({name}.item_ids)), 0)"
    ).first()[0]
    matches_by_text_df = broadcast_if_small(
        matches_df.groupBy(join_key).agg(collect_list(name).alias(name)), num_entries
    )
    return documents.join(
        matches_by_text_df, expr(f"{_TEXT_HASH} = {join_key}"), "left"
    ).drop(join_key)


def _find_matches(
    items_df: DataFrame, config: OverlapConfig, previous_matches: Column
) -> Column:
    item_ids, item_texts = items_df.toArrow().to_pydict().values()
    thresholds = (config.min_words, config.item_coverage)
    get_automaton = broadcast_factory(
        items_df.sparkSession, BenchmarkAutomaton, item_ids, item_texts, *thresholds
    )

    def find_items(texts: pa.Array, previous_matches: pa.Array) -> pa.Array:
        words = normalised_words(texts)
        word_offsets = words.bounds.tolist()
        matches_by_row = defaultdict(_WindowMatches)
        for start, end, match_length, matched_ids in get_automaton().occurrences(words):
            row = bisect_right(word_offsets, start) - 1
            matches_by_row[row].add(
                start - word_offsets[row],
                end - word_offsets[row],
                match_length,
                matched_ids,
            )
        for row, previous in zip(
            previous_matches.value_parent_indices().tolist(),
            previous_matches.flatten().tolist(),
        ):
            for span in previous["spans"]:
                word_range = span["first_word"], span["end_word"]
                matches_by_row[row].add(
                    *word_range, previous["longest_match"], previous["item_ids"]
                )

        defaults = {"n_hit": 0, "longest_match": 0, "item_ids": [], "spans": []}
        results = [
            {"n_words": count, **defaults} for count in np.diff(word_offsets).tolist()
        ]
        byte_offsets = flatten_binary_array(texts)[1]
        for row, matches in matches_by_row.items():
            results[row] |= matches.describe(
                texts[row].as_py(), words, word_offsets[row], byte_offsets[row]
            )
        return pa.array(results, previous_matches.type.value_type)

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter.
    return text_udf(find_items, _MATCHES_SCHEMA).asNondeterministic()(
        make_valid_utf8("text"), previous_matches
    )


@dataclass
class _WindowMatches:
    """The matching word windows in one document."""

    windows: list[tuple[int, int]] = field(default_factory=list)
    longest: int = 0
    items: set[str | None] = field(default_factory=set)

    def add(
        self, first: int, end: int, matched: int, item_ids: Iterable[str | None]
    ) -> None:
        self.windows.append((first, end))
        self.longest = max(self.longest, matched)
        self.items.update(item_ids)

    def describe(
        self, text: bytes, words: Words, word_offset: int, byte_offset: int
    ) -> dict:
        merged_windows = []
        for start, end in sorted(self.windows):
            if merged_windows and start <= merged_windows[-1][1]:
                merged_windows[-1][1] = max(merged_windows[-1][1], end)
            else:
                merged_windows.append([start, end])
        code_point_offsets = sizes_to_offsets(
            np.frombuffer(text, np.uint8) & 0xC0 != 0x80
        )

        def build_span(start: int, end: int) -> tuple[int, ...]:
            last_word = word_offset + end - 1
            start_byte = words.starts[word_offset + start] - byte_offset
            end_byte = (
                words.starts[last_word]
                + len(words.values[last_word].as_py())
                - byte_offset
            )
            return (
                code_point_offsets[start_byte],
                code_point_offsets[end_byte],
                start,
                end,
            )

        return {
            "n_hit": sum(end - start for start, end in merged_windows),
            "longest_match": self.longest,
            "item_ids": sorted(self.items - {None}),
            "spans": [build_span(*window) for window in merged_windows],
        }
