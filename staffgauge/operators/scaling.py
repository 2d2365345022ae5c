"""Standardize features using the mean and population standard deviation of the training rows."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from staffgauge.functions.expressions import aliased_columns, with_columns
from staffgauge.operators.feature_sets import (
    FeatureSets,
    unpivot_features,
    feature_stats_expr,
)


class Scale(NamedTuple):
    """A feature's mean and population standard deviation."""

    mean: float = 0.0
    deviation: float = 0.0


# Scaling statistics keyed by data set and feature, in the order that models expect.
Scaling = Mapping[str, Mapping[str, Scale]]

# Detect constant features by min = max, so floating-point error cannot give a nonzero deviation.
SCALE_AGGREGATES = {
    "mean": "if(min(value) = max(value), min(value), avg(value))",
    "deviation": "if(min(value) = max(value), 0D, stddev_pop(value))",
}


def fit_scaling(
    df: DataFrame, features: FeatureSets, by: str = "profession"
) -> Scaling:
    """Compute scaling statistics for all features in one pass. Empty data sets get identity scaling."""
    unpivoted, series = unpivot_features(df, features, by)
    stats = (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("series")
        .agg(*aliased_columns(**SCALE_AGGREGATES))
    )
    scales = {
        series_id: Scale(mean, deviation)
        for series_id, mean, deviation in stats.collect()
    }
    scaling = {name: {} for name in features}
    for series_id, (name, feature) in enumerate(series):
        scaling[name][feature] = scales.get(series_id, Scale())
    return scaling


def standardize(df: DataFrame, scaling: Scaling, by: str = "profession") -> DataFrame:
    """Subtract each feature's mean and divide by its standard deviation, or by 1 if it was constant."""
    scales_expr = feature_stats_expr(by, scaling, *Scale._fields)
    zscore_lambda = (
        "(value, own) -> (value - own.mean) / if(own.deviation = 0, 1D, own.deviation)"
    )
    return with_columns(df, vector=f"zip_with(vector, {scales_expr}, {zscore_lambda})")


def serialize_scaling(scaling: Scaling) -> dict[str, list[dict]]:
    """Convert the scaling to a JSON-serializable dict, preserving each data set's feature order."""
    return {
        name: [
            {"feature": feature, **scale._asdict()} for feature, scale in scales.items()
        ]
        for name, scales in scaling.items()
    }


def deserialize_scaling(document: Mapping[str, list[dict]]) -> Scaling:
    """Rebuild the scaling from the output of :func:`serialize_scaling`."""
    return {
        name: {
            entry["feature"]: Scale(entry["mean"], entry["deviation"])
            for entry in entries
        }
        for name, entries in document.items()
    }
