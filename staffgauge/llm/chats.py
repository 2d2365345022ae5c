"""Deduplicate logged conversation snapshots and render them as training text in pure Spark SQL.

A service that logs each request stores a new snapshot of a chat on every turn. Training on all
snapshots would repeat the early turns many times, so only maximal conversations are rendered.

The log has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Turns are sorted by turn
number (nulls last), then role, then hash; turn numbers are not compared across conversations.
A null role becomes ``unknown`` and null text becomes empty. Duplicate rows count once, and rows
with a null ``conv_id`` are dropped.

Snapshots are detected by hash only, and conversation text is shuffled once. Hashing of long
conversations is distributed across tasks. Splitting them into parts shuffles their text again.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from staffgauge.functions.expressions import (
    literal,
    aliased_columns,
    position_in,
    record,
    prefix_scan,
    with_columns,
)
from staffgauge.llm.frames import prepare_for_join
from staffgauge.storage import materialize

ROLES = ("system", "user", "assistant")

# Conversations with more rows than this are hashed across tasks. This doesn't affect the result.
_MAX_SINGLE_TASK_ROWS = 1024

# Sort key that also uniquely identifies a turn (the ``said`` struct) within its conversation.
_TURN_SORT_KEY = record(
    is_unnumbered="said.turn IS NULL",
    turn="said.turn",
    speaker=position_in("said.role", ROLES),
    digest="unhex(left(sha2(concat(length(said.role), ':', said.role, said.text), 256), 32))",
)

# A turn's contribution to each half of the rolling hash. XORing it in again removes it.
_HASH_TERMS = {
    half: f"xxhash64('{half}', depth, place.digest)" for half in ("high", "low")
}
_PREFIX_KEYS = ["depth", *_HASH_TERMS]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns contribute to the loss."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    learned_role: str = "assistant"


def format_chats(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Render every conversation that is not a prefix of a longer one.

    Identical conversations are deduplicated to the smallest ``conv_id`` and counted in
    ``n_copies``. The other columns are ``part``, ``n_turns``, ``text`` and ``learned_spans``, the
    code point offsets of the spans included in the loss. Template markers inside a turn are escaped
    with a space to prevent turn injection. Extra input columns are ignored, and an empty log
    produces no rows.

    By default each conversation is one row, regardless of size. If ``part_turns`` is set, it is
    split into rows of at most that many turns, numbered from 0 in ``part``.
    """
    if part_turns is not None and part_turns < 1:
        raise ValueError("A part must hold at least one turn")
    turns = _clean_turns(log_df)
    short_df, long_df = _by_length(turns, part_turns or _MAX_SINGLE_TASK_ROWS)
    long_prefixes = materialize(_partitioned_prefix_hashes(long_df))
    prefixes = materialize(_prefix_hashes(short_df)).unionByName(long_prefixes)
    maximal_df = prepare_for_join(_maximal_conversations(prefixes))
    unsplit_turns = short_df if part_turns else turns
    unsplit_chats = _collect_turns(
        with_columns(unsplit_turns.join(maximal_df, "conv_id"), part="0L"), template
    )
    if not part_turns:
        return _render(unsplit_chats, template)

    part_expr = f"(depth - 1) DIV {part_turns} AS part"
    part_lookup = long_prefixes.selectExpr("conv_id", "place", part_expr).join(
        maximal_df, "conv_id"
    )
    split_turns = with_columns(long_df, place=_TURN_SORT_KEY).join(
        part_lookup, ["conv_id", "place"]
    )
    # Aggregate before the union so unsplit conversations reuse the partitioning from their join.
    return _render(unsplit_chats.union(_collect_turns(split_turns, template)), template)


def _clean_turns(log_df: DataFrame) -> DataFrame:
    turn_struct = record(
        turn="turn", role="coalesce(role, 'unknown')", text="coalesce(text, '')"
    )
    return log_df.filter("conv_id IS NOT NULL").select(
        "conv_id", *aliased_columns(said=turn_struct)
    )


def _by_length(turns: DataFrame, max_rows: int) -> tuple[DataFrame, DataFrame]:
    """Split into conversations of at most ``max_rows`` rows (counting duplicates) and the rest."""
    sizes = turns.groupBy("conv_id").agg(*aliased_columns(size="count(*)"))
    long_ids = prepare_for_join(sizes.filter(f"size > {max_rows}").select("conv_id"))
    return turns.join(long_ids, "conv_id", "left_anti"), turns.join(
        long_ids, "conv_id", "left_semi"
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``depth`` and a 128-bit rolling hash of the prefix ending at it."""
    turn_keys = (
        turns.select("conv_id", *aliased_columns(place=_TURN_SORT_KEY))
        .repartition("conv_id")
        .distinct()
    )
    window = "OVER (PARTITION BY conv_id ORDER BY place ROWS UNBOUNDED PRECEDING)"
    hashes = {half: f"bit_xor({term}) {window}" for half, term in _HASH_TERMS.items()}
    return with_columns(with_columns(turn_keys, depth=f"count(*) {window}"), **hashes)


def _partitioned_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute :func:`_prefix_hashes` for conversations that may be too long for one task."""
    turn_keys = turns.select(
        "conv_id", *aliased_columns(place=_TURN_SORT_KEY)
    ).distinct()
    partitioned = turn_keys.repartitionByRange("conv_id", "place")
    with_partition_id = materialize(
        with_columns(partitioned, slice="spark_partition_id()")
    )
    with_depth = materialize(
        _add_running_totals(with_partition_id, "sum", "+", depth="1L")
    )
    return _add_running_totals(with_depth, "bit_xor", "^", **_HASH_TERMS).drop("slice")


def _add_running_totals(
    df: DataFrame, total: str, operator: str, **terms: str
) -> DataFrame:
    """Add running totals per conversation, computed per ``slice`` to spread large ones over tasks.

    Slices are range partitions, so at most one conversation in each carries over from earlier
    partitions. The broadcast size is therefore bounded by the number of partitions.
    """
    terms_df = with_columns(df, **terms)
    totals = terms_df.groupBy("conv_id", "slice").agg(
        *aliased_columns(**{t: f"{total}({t})" for t in terms})
    )
    carry_window = "PARTITION BY conv_id ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_exprs = {
        f"carried_{term}": f"{total}({term}) OVER ({carry_window})" for term in terms
    }
    carry_df = totals.select(
        "conv_id", "slice", *aliased_columns(**carry_exprs)
    ).dropna()
    local_window = "PARTITION BY conv_id, slice ORDER BY place ROWS UNBOUNDED PRECEDING"
    running_totals = {
        t: f"({total}({t}) OVER ({local_window})) {operator} nvl(carried_{t}, 0)"
        for t in terms
    }
    joined = terms_df.join(broadcast(carry_df), ["conv_id", "slice"], "left")
    return with_columns(joined, **running_totals).drop(*carry_exprs)


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    last_prefixes = prefixes.groupBy("conv_id").agg(
        F.max(struct(*_PREFIX_KEYS)).alias("last")
    )
    by_hash = last_prefixes.select("conv_id", "last.*").groupBy(*_PREFIX_KEYS)
    deduplicated = by_hash.agg(
        *aliased_columns(conv_id="min(conv_id)", n_copies="count(*)")
    )
    # XORing a turn out of its rolling hash gives the hash of the preceding prefix.
    parent_hashes = (f"{half} ^ {term} AS {half}" for half, term in _HASH_TERMS.items())
    proper_prefixes = (
        prefixes.filter("depth > 1")
        .selectExpr("depth - 1 AS depth", *parent_hashes)
        .distinct()
    )
    return deduplicated.join(proper_prefixes, _PREFIX_KEYS, "left_anti").select(
        "conv_id", "n_copies"
    )


def _collect_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Aggregate to one row per part, with its ``turns`` deduplicated and sorted."""
    fields = {
        field: _escape_template_markers(f"said.{field}", template)
        for field in ("role", "text")
    }
    sorted_turns = f"sort_array(transform(collect_set(said), said -> {record(place=_TURN_SORT_KEY, **fields)}))"
    return turns.groupBy("conv_id", "part", "n_copies").agg(
        *aliased_columns(turns=sorted_turns)
    )


def _escape_template_markers(expr: str, template: ChatTemplate) -> str:
    for marker in (template.opening, template.closing):
        if len(marker) > 1:
            expr = f"replace({expr}, {literal(marker)}, {literal(f'{marker[0]} {marker[1:]}')})"
    return expr


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    header = f"{literal(template.opening)}, said.role, {literal(template.after_role)}"
    footer = literal(template.closing + template.after_turn)
    blocks = f"transform(turns, said -> concat({header}, said.text, {footer}))"
    end = f"stop - {len(template.after_turn)}"
    span = record(start=f"{end} - {len(template.closing)} - length(said.text)", end=end)
    loss_span_fn = f"(said, stop) -> if(said.role = {literal(template.learned_role)}, {span}, NULL)"
    end_offsets = prefix_scan(f"transform({blocks}, block -> length(block))")
    return parts.selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        "n_copies",
        f"array_join({blocks}, '') AS text",
        f"array_compact(zip_with(turns, {end_offsets}, {loss_span_fn})) AS learned_spans",
    )
