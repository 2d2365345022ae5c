"""Several data sets in one table, each with its own features and its own fitted statistics.

A column, by default ``profession``, names the data set that a row belongs to, and the array column
``vector`` holds the row's features in that data set's order. Keeping the sets together lets one
pass fit or transform all of them. Keeping the features together keeps generated code small: with
an expression per column it outgrows what the JVM will compile, and runs about seven times slower.
"""

from collections.abc import Collection, Mapping
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staffgauge.domain import FEATURES
from staffgauge.functions.expressions import constant, let, with_columns

# The ordered features of each data set, by its name.
FeatureSets = Mapping[str, Collection[str]]


def feature_columns(features: FeatureSets) -> list[str]:
    """Every feature of some data set, in the order of the feature table."""
    used = dict.fromkeys(column for own in features.values() for column in own)
    return [column for column in dict.fromkeys([*FEATURES, *used]) if column in used]


def dataset_lookup_expr(by: str, values: Mapping[str, Any], kind: str) -> str:
    """The value of a row's data set. The values are a constant of the plan, so there is no join."""
    return f"{constant(values, f'MAP<STRING, {kind}>')}[{by}]"


def feature_stats_expr(
    by: str, fitted: Mapping[str, Mapping[str, NamedTuple]], *fields: str
) -> str:
    """An array that lines up with ``vector`` and holds the named statistics of each feature."""
    lists = {
        name: [one._asdict() for one in own.values()] for name, own in fitted.items()
    }
    return dataset_lookup_expr(
        by, lists, f"ARRAY<STRUCT<{', '.join(f'{f}: DOUBLE' for f in fields)}>>"
    )


def pack_features(
    rows: DataFrame, features: FeatureSets, by: str = "profession"
) -> DataFrame:
    """Replace the feature columns by ``vector``."""
    columns = feature_columns(features)
    places = {
        name: [columns.index(feature) for feature in own]
        for name, own in features.items()
    }
    vector = _select_elements_expr(f"array({', '.join(columns)})", places, by)
    return rows.selectExpr(
        *(c for c in rows.columns if c not in columns), f"{vector} AS vector"
    )


def unpack_features(
    rows: DataFrame, features: FeatureSets, by: str = "profession"
) -> DataFrame:
    """Replace ``vector`` by a column per feature, which is null in data sets without it."""
    columns = feature_columns(features)
    places = {
        name: [[*own].index(column) if column in own else None for column in columns]
        for name, own in features.items()
    }
    widened = with_columns(rows, vector=_select_elements_expr("vector", places, by))
    cells = (
        f"get(vector, {place}) AS {column}" for place, column in enumerate(columns)
    )
    at = rows.columns.index("vector")
    return widened.selectExpr(*rows.columns[:at], *cells, *rows.columns[at + 1 :])


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Inside a task, one or more vectors of the same data set as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def unpivot_features(
    rows: DataFrame, features: FeatureSets, by: str
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The cells as ``series`` and ``value``, and the data set and feature that each series is.

    In this form one small aggregate serves every feature.
    """
    starts = dict(zip(features, accumulate(map(len, features.values()), initial=0)))
    numbered = rows.selectExpr(
        f"{dataset_lookup_expr(by, starts, 'INT')} AS first", "vector"
    )
    cells = numbered.selectExpr("first", "posexplode_outer(vector) AS (place, value)")
    series = [(name, feature) for name, own in features.items() for feature in own]
    return cells.selectExpr("first + place AS series", "value"), series


def _select_elements_expr(
    array: str, places: Mapping[str, list[int | None]], by: str
) -> str:
    """The elements of ``array`` at the places listed for the row's data set."""
    own_places = dataset_lookup_expr(by, places, "ARRAY<INT>")
    return let("elements", array, f"transform({own_places}, place -> elements[place])")
