"""Impute missing features with exact medians and clip outliers to exact percentiles."""

from collections.abc import Callable, Mapping
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from staffgauge.functions.expressions import constant, aliased_columns, with_columns
from staffgauge.operators.feature_sets import (
    FeatureSets,
    unpivot_features,
    feature_stats_expr,
)
from staffgauge.operators.joins import create_lookup_table
from staffgauge.operators.quantiles import (
    OrderStatistics,
    interpolate,
    compute_order_statistics,
    quantile_ranks,
)
from staffgauge.session import create_local_dataframe

CLIP_QUANTILES = (0.01, 0.99)


class Bounds(NamedTuple):
    """A feature's imputation value and optional clipping range."""

    fill: float
    low: float | None = None
    high: float | None = None


# Bounds keyed by dataset name, then by feature name.
CleaningBounds = Mapping[str, Mapping[str, Bounds]]


def is_outlier_prone(feature: str) -> bool:
    """Flag ratios (inflated by small divisors) and workloads (skewed by centrally booked work)."""
    return "_per_" in feature or feature.startswith("work_")


def fit_cleaning(
    rows: DataFrame,
    features: FeatureSets,
    by: str = "profession",
    clips: Callable[[str], bool] = is_outlier_prone,
) -> CleaningBounds:
    """Compute each feature's median and, if selected by ``clips``, its post-imputation percentiles.

    Imputation inserts equal values at the middle rank, so each post-imputation rank maps to a known
    rank among the non-null values. Medians and percentiles can therefore share the same passes.
    """
    values_df, series = unpivot_features(rows, features, by)
    is_clipped = constant([clips(feature) for _, feature in series], "ARRAY<BOOLEAN>")
    ranks = quantile_ranks("count", 0.5) + [
        f"if({is_clipped}[series], {_rank_before_imputation(rank)}, NULL)"
        for quantile in CLIP_QUANTILES
        for rank in quantile_ranks("count + missing", quantile)
    ]
    stats_by_series = compute_order_statistics(values_df, ranks)
    bounds = {name: {} for name in features}
    for series_id, (name, feature) in enumerate(series):
        stats = stats_by_series.get(series_id)
        bounds[name][feature] = (
            _build_bounds(stats, clips(feature)) if stats else Bounds(0.0)
        )
    return bounds


def clean(rows: DataFrame, bounds: CleaningBounds, by: str = "profession") -> DataFrame:
    """Impute nulls and clip outliers in ``vector``."""
    bounds_expr = feature_stats_expr(by, bounds, *Bounds._fields)
    # ``greatest`` and ``least`` ignore nulls, so features with null bounds are not clipped.
    clean_expr = (
        "(value, own) -> least(greatest(coalesce(value, own.fill), own.low), own.high)"
    )
    return with_columns(rows, vector=f"zip_with(vector, {bounds_expr}, {clean_expr})")


def estimate_quantiles(
    rows: DataFrame,
    features: FeatureSets,
    quantiles: Mapping[str, float],
    rank_tolerance: float,
) -> DataFrame:
    """Return each feature's ``value_count`` and named quantiles, accurate to ``rank_tolerance``."""
    values_df, series = unpivot_features(rows, features, "profession")
    ranks = [quantile_ranks("count", quantile)[0] for quantile in quantiles.values()]
    stats_by_series = compute_order_statistics(values_df, ranks, slack=rank_tolerance)
    records = []
    for series_id, (name, feature) in enumerate(series):
        stats = stats_by_series.get(series_id, OrderStatistics(0, 0, []))
        estimates = dict(zip(quantiles, stats.values))
        records.append(
            dict(profession=name, feature=feature, value_count=stats.count, **estimates)
        )
    quantile_fields = ", ".join(f"{column} DOUBLE" for column in quantiles)
    schema = f"profession STRING, feature STRING, value_count BIGINT, {quantile_fields}"
    return create_local_dataframe(rows.sparkSession, records, schema)


def summarize_features(
    rows: DataFrame, features: FeatureSets, by: str = "profession", **aggregates: str
) -> DataFrame:
    """Compute the given aggregates over ``value``, with one row per dataset and ``feature``."""
    values_df, series = unpivot_features(rows, features, by)
    labels = [
        {"series": i, by: name, "feature": feature}
        for i, (name, feature) in enumerate(series)
    ]
    summary_df = values_df.groupBy("series").agg(*aliased_columns(**aggregates))
    return summary_df.join(
        create_lookup_table(rows.sparkSession, labels), "series"
    ).select(by, "feature", *aggregates)


def _rank_before_imputation(rank: str) -> str:
    """Build SQL that maps a post-imputation rank to its original rank, or null if imputed."""
    return f"""CASE
        WHEN {rank} < count DIV 2 THEN {rank}
        WHEN {rank} >= count DIV 2 + missing THEN {rank} - missing
    END"""


def _build_bounds(stats: OrderStatistics, should_clip: bool) -> Bounds:
    median_pair, *tail_pairs = batched(stats.values, 2)
    median = interpolate(*median_pair, stats.count, 0.5) if stats.count else 0.0
    if not should_clip:
        return Bounds(median)
    limits = []
    for pair, quantile in zip(tail_pairs, CLIP_QUANTILES):
        lower, upper = (median if value is None else value for value in pair)
        limits.append(interpolate(lower, upper, stats.count + stats.missing, quantile))
    return Bounds(median, *limits)
