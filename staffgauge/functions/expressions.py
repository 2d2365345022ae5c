"""Helpers for building SQL literals, lookups and aliases."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Spark substitutes ``${name}`` even within quotes, so the dollar sign is escaped as well.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def aliased_columns(**expressions: str) -> list[Column]:
    """Return aliased columns for ``select`` and ``agg``, in argument order."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def constant(value: Any, data_type: str) -> str:
    """Encode nested lists and dicts as one ``data_type`` constant, parsed at planning time."""
    return f"from_json({literal(json.dumps(value))}, '{data_type}')"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string literals, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return f"array({', '.join(map(literal, values))})"


def position_in(value: str, choices: Iterable[str]) -> str:
    """Return the 1-based position of ``value`` in ``choices``; unmatched values sort last."""
    choices = list(choices)
    position = f"array_position({string_array(choices)}, {value})"
    return f"int(coalesce(nullif({position}, 0), {len(choices) + 1}))"


def case_when(key: str, branches: Mapping[str, str], default: str = "NULL") -> str:
    """Build a ``CASE`` expression that selects a branch by the string value of ``key``."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {branch}" for name, branch in branches.items()
    )
    return f"CASE {key} {cases} ELSE {default} END"


def map_labels(code: str, labels: Mapping[str, str], default: str | None = None) -> str:
    """Map ``code`` to its label, falling back to ``default``."""
    branches = {name: literal(label) for name, label in labels.items()}
    return case_when(code, branches, "NULL" if default is None else literal(default))


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, evaluating it once even if a lambda reuses it."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Compute an inclusive prefix scan, using recursive doubling to avoid quadratic time."""
    stride = "shiftleft(1, step)"
    combined = (
        f"if(at < {stride}, own, {combine.format('own', f'totals[at - {stride}]')})"
    )
    steps = "sequence(0, int(log2(greatest(size(terms), 1))))"
    scan_step = f"(totals, step) -> transform(totals, (own, at) -> {combined})"
    return let("terms", values, f"aggregate({steps}, terms, {scan_step})")


def record(**fields: str) -> str:
    """Build a struct from named expressions."""
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )


def explode_structs(structs: Iterable[str]) -> str:
    """Build a generator that explodes each row into one row per struct, without a shuffle."""
    return f"inline(array({', '.join(structs)}))"
