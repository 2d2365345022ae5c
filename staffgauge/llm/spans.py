"""SQL expressions for text spans, using zero-based code point offsets with exclusive ends."""

from staffgauge.functions.expressions import let, literal, record, prefix_scan

SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, value: STRING>>"


def match_spans(
    text: str, pattern: str, group: int = 0, include_prefix: bool = False
) -> str:
    """Build SQL that returns the leftmost non-overlapping regex matches as ``SPANS_SCHEMA``.

    Each span covers the capture ``group``, which must end where the match ends. With
    ``include_prefix``, the span covers the full match, but its ``value`` is still only the group.
    """
    pattern = literal(pattern)
    lengths = "transform(found, (hit, n) -> length(gaps[n]) + length(hit))"
    ends = let("gaps", f"split({text}, {pattern})", prefix_scan(lengths))
    value = f"regexp_extract(hit, {pattern}, {group})" if group else "hit"
    start = "stop - length(hit)" if include_prefix else "stop - length(part)"
    span = let("part", value, record(start=start, end="stop", value="part"))
    spans = f"zip_with(found, {ends}, (hit, stop) -> {span})"
    matches = f"regexp_extract_all(coalesce({text}, ''), {pattern}, 0)"
    return let(
        "found",
        matches,
        f"if(size(found) = 0, cast(array() AS {SPANS_SCHEMA}), {spans})",
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Build SQL that replaces each span in ``text`` with ``replacement``.

    ``spans`` must be sorted by start. Overlapping spans are merged into a single replacement.
    """

    def slice_text(start: str, end: str) -> str:
        # UTF-32 gives constant-time offset lookups. Prepend a BOM so that decoding doesn't strip
        # one that belongs to the text.
        encoded_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {encoded_slice}), 'UTF-32')"

    prev_end = "if(n = 0, 0, reached[n - 1])"
    segment = f"concat({slice_text(prev_end, 'span.start')}, {literal(replacement)})"
    segments = (
        f"transform({spans}, (span, n) -> if(span.start < {prev_end}, '', {segment}))"
    )
    suffix = slice_text("element_at(reached, -1)", "length(wide) DIV 4")
    running_max_ends = prefix_scan(
        f"transform({spans}, span -> span.end)", "greatest({}, {})"
    )
    replaced = let(
        "reached", running_max_ends, f"concat(array_join({segments}, ''), {suffix})"
    )
    return f"if(size({spans}) > 0, {let('wide', f"encode({text}, 'UTF-32')", replaced)}, {text})"
