"""Error metrics and residual histograms for logged estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from staffgauge.functions.expressions import aliased_columns
from staffgauge.functions.metrics import error_metrics
from staffgauge.functions.numbers import is_finite
from staffgauge.operators.joins import prepare_lookup_join

MODEL_KEYS = ["profession", "model_name", "model_version"]
IS_VALID_ESTIMATE = f"{is_finite('observed')} AND {is_finite('predicted')}"


def filter_valid_estimates(estimates: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep estimates with finite observed and predicted values, and select the evaluation columns."""
    return estimates.filter(IS_VALID_ESTIMATE).select(
        "estimate_id", *MODEL_KEYS, "observed", "predicted", *extra_columns
    )


def error_metric_aggregates(*names: str) -> list[Column]:
    """Return aggregate columns for the named error metrics, or for all metrics if none are named."""
    return aliased_columns(
        **error_metrics(*names, observed="observed", predicted="predicted")
    )


def compute_residual_histogram(
    residuals: DataFrame, group_keys: Sequence[str], bins: int
) -> DataFrame:
    """Count each group's ``residual`` values in equal-width bins. A zero range is widened to 1."""
    return bin_residuals(residuals, group_keys, bins)[1]


def bin_residuals(
    residuals: DataFrame, group_keys: Sequence[str], bins: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``bin_no`` added, and the :func:`compute_residual_histogram` counts."""
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    padding = "if(min(residual) = max(residual), 0.5D, 0D)"
    aggregates = aliased_columns(
        low=f"min(residual) - {padding}",
        high=f"max(residual) + {padding}",
        mean_residual="avg(residual)",
    )
    ranges = prepare_lookup_join(residuals.groupBy(*group_keys).agg(*aggregates))
    bin_index = f"floor(try_divide({bins} * (residual - low), high - low))"
    binned = residuals.join(ranges, list(group_keys)).select(
        *residuals.columns,
        *aliased_columns(bin_no=f"int(least({bin_index}, {bins - 1})) + 1"),
    )
    bin_keys = binned.select(*group_keys, "bin_no")
    all_bins = ranges.selectExpr("*", f"explode(sequence(1, {bins})) AS bin_no")
    bin_counts = all_bins.join(
        bin_keys.groupBy(bin_keys.columns).count(), bin_keys.columns, "left"
    )
    histogram_columns = aliased_columns(
        bin_low=f"low + (bin_no - 1) * (high - low) / {bins}",
        bin_high=f"low + bin_no * (high - low) / {bins}",
        estimates="nvl(count, 0)",
    )
    return binned, bin_counts.select(
        *bin_keys.columns, *histogram_columns, "mean_residual"
    )
