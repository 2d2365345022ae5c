"""Evaluate past models from their logged estimates."""

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import LOGGED_MODELS
from staffgauge.functions.expressions import aliased_columns, position_in
from staffgauge.functions.ratings import absolute_status, relative_status, status_counts
from staffgauge.operators.ranking import mark_best
from staffgauge.operators.residuals import (
    IS_VALID_ESTIMATE,
    MODEL_KEYS,
    error_metric_aggregates,
    compute_residual_histogram,
    filter_valid_estimates,
)
from staffgauge.sources.tables import read_table


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE, R² and MAPE for each logged model."""
    return (
        _read_deduplicated_estimates(spark, data_dir)
        .groupBy(MODEL_KEYS)
        .agg(*error_metric_aggregates())
    )


def metrics_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and R² per logged model and province."""
    estimates = _read_deduplicated_estimates(spark, data_dir, "il_kod").filter(
        "il_kod IS NOT NULL"
    )
    return estimates.groupBy(*MODEL_KEYS, "il_kod").agg(
        *error_metric_aggregates("num_samples", "mae", "r2")
    )


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Count each logged model's residuals in equal-width bins over their range, keeping empty bins."""
    residuals = _read_deduplicated_estimates(spark, data_dir).select(
        *MODEL_KEYS, *aliased_columns(residual="observed - predicted")
    )
    return compute_residual_histogram(residuals, MODEL_KEYS, bins)


def compare_scored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ``r2`` and status counts, and flag the best per profession and version."""
    status = relative_status("observed", "predicted")
    count_exprs = status_counts("balanced", "surplus", "deficit", status=status)
    metrics = (
        _read_deduplicated_estimates(spark, data_dir)
        .groupBy(MODEL_KEYS)
        .agg(*error_metric_aggregates("r2"), *aliased_columns(**count_exprs))
    )
    pct_exprs = {
        f"{name}_pct": f"100D * {name} / ({' + '.join(count_exprs)})"
        for name in count_exprs
    }
    order = f"r2 DESC, {position_in('model_name', LOGGED_MODELS)}, model_name"
    return mark_best(
        metrics.select("*", *aliased_columns(**pct_exprs)),
        ["profession", "model_version"],
        order,
    )


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimate's residual and status, with province and district parsed from its label."""
    points = read_table(spark, data_dir, "estimates").select(
        "estimate_id",
        "profession",
        *aliased_columns(
            province="split_part(place_label, '-', 1)",
            district="split_part(place_label, '-', 2)",
            difference=f"if({IS_VALID_ESTIMATE}, observed - predicted, NULL)",
        ),
    )
    return points.distinct().select(
        "*", *aliased_columns(status=absolute_status("difference"))
    )


def _read_deduplicated_estimates(
    spark: SparkSession, data_dir: str, *also: str
) -> DataFrame:
    # Rows with the same ID are exact duplicates. distinct() uses a hash aggregate, whereas
    # dropDuplicates() on the ID would require a sort.
    return filter_valid_estimates(
        read_table(spark, data_dir, "estimates"), *also
    ).distinct()
