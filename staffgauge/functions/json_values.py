"""Strict parsing of loosely structured JSON using Spark's variant type.

A typed ``from_json`` discards an entire array if one element has the wrong type, and accepts
trailing content. Variants preserve each value's JSON type, so values can be validated individually.
"""

from staffgauge.functions.expressions import let, literal, record, prefix_scan
from staffgauge.functions.numbers import finite

# Matches a string (with its colon, if a key), a brace or unmatched quote, or the text in between.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|["{}]|[^"{}]++'


def parse_single_json(json_text: str) -> str:
    """Parse exactly one complete JSON value as a variant, returning null for any other input.

    The input is wrapped in an array with its own hash as a trailing sentinel. It cannot contain
    that hash, so input that closes the array early or injects extra elements is detected.

    For duplicate object keys, the last value is kept. Variants only allow duplicates through a
    session-wide config, so a failed parse is retried once with the earlier occurrences renamed.
    """
    wrapped = f"""from_json(
        concat('[', if(is_retry, {_with_unique_keys(json_text)}, {json_text}), ',"', mark, '"]'),
        'ARRAY<VARIANT>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'true')
    )"""
    payload = (
        "if(size(frame) = 2 AND string(get(frame, 1)) = mark, get(frame, 0), NULL)"
    )
    try_parse = (
        f"(found, is_retry) -> coalesce(found, {let('frame', wrapped, payload)})"
    )
    parsed = f"aggregate(array(false, true), cast(NULL AS VARIANT), {try_parse})"
    return let("mark", f"sha2({json_text}, 256)", parsed)


def _with_unique_keys(json_text: str) -> str:
    """Prefix all but the last occurrence of each key in an object with ``mark`` and a token index.

    When tokens are sorted by depth, each object's keys follow its opening brace, which identifies
    the object they belong to. Nothing else is modified, so malformed JSON stays malformed.
    """
    depths = prefix_scan(
        "transform(tokens, token -> int(token = '{') - int(token = '}'))"
    )
    indexed = (
        "transform(tokens, (token, place) -> struct(place AS place, token AS token))"
    )
    by_depth = f"sort_array(zip_with({depths}, {indexed}, (depth, at) -> struct(depth, at AS at)))"
    object_ids = prefix_scan("transform(nested, at -> int(at.token = '{'))")
    key_name = "get(json_object_keys(concat('{', at.token, '0}')), 0)"
    entry = record(
        key=record(object="object", name=key_name), place="at.place", token="at.token"
    )
    by_key = f"sort_array(zip_with({object_ids}, nested, (object, at) -> {entry}))"
    is_duplicate = "at.key.name IS NOT NULL AND at.key = get(keyed, n + 1).key"
    renamed = """concat('"', mark, at.place, ' ', substring(at.token, 2))"""
    token = record(place="at.place", token=f"if({is_duplicate}, {renamed}, at.token)")
    joined = f"array_join(sort_array(transform(keyed, (at, n) -> {token})).token, '')"
    joined = let("nested", f"{by_depth}.at", let("keyed", by_key, joined))
    return let(
        "tokens", f"regexp_extract_all({json_text}, {literal(_TOKEN)}, 0)", joined
    )


def _if_numeric(value: str, numeric_expr: str) -> str:
    return (
        f"if(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, {numeric_expr})"
    )


def json_double(value: str) -> str:
    """Cast a variant to a double, or return null if it is not a finite JSON number."""
    return _if_numeric(value, finite(f"try_cast({value} AS DOUBLE)"))


def json_long(value: str) -> str:
    """Cast a variant to a long, or return null if it is not an integral JSON number in range."""
    is_integral = f"try_cast({value} AS DOUBLE) % 1 = 0"
    return _if_numeric(value, f"if({is_integral}, try_cast({value} AS BIGINT), NULL)")


def json_string(value: str) -> str:
    """Cast a variant to a string, or return null if it is not a JSON string."""
    return f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def json_elements(value: str) -> str:
    """Return a variant's elements, or an empty array if it is not a JSON array."""
    return f"coalesce(try_cast({value} AS ARRAY<VARIANT>), array())"


def json_doubles(value: str) -> str:
    """Cast a JSON array to doubles, with null for each element that isn't a finite number."""
    is_numeric_array = (
        f"schema_of_variant({value}) RLIKE '^ARRAY<(BIGINT|DECIMAL|DOUBLE)'"
    )
    bulk_cast = (
        f"transform(try_cast({value} AS ARRAY<DOUBLE>), number -> {finite('number')})"
    )
    elementwise_cast = (
        f"transform({json_elements(value)}, element -> {json_double('element')})"
    )
    return f"if({is_numeric_array}, {bulk_cast}, {elementwise_cast})"


def json_member(value: str, path: str) -> str:
    """Extract the variant at a dotted path, or return null if the path is missing."""
    return f"try_variant_get({value}, '$.{path}')"


def is_json_object(value: str) -> str:
    """Check whether a variant is a JSON object."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>) IS NOT NULL"
