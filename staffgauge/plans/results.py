"""Queries that compare past studies using their stored result files.

Each query reads the ``run_files`` table, or ``<folder>/<study>/<name>`` files if ``folder`` is set.
Model-specific files are filtered to ``models``, which defaults to the three neural networks.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import LOGGED_MODELS, PROFESSIONS
from staffgauge.functions.expressions import (
    literal,
    aliased_columns,
    is_in,
    record,
    with_columns,
)
from staffgauge.functions.ratings import r2_band
from staffgauge.operators import run_results
from staffgauge.sources.datasets import write_csv, write_json_lines, write_parquet
from staffgauge.sources.run_files import (
    RunFiles,
    get_latest_files,
    read_run_files_from_folder,
)
from staffgauge.sources.tables import read_table
from staffgauge.storage import materialize, resolve_output_folder

log = logging.getLogger(__name__)

_MAX_NAMES_IN_WARNING = 20
_RUN_METRICS = (
    "r2",
    "mae",
    "rmse",
    "mape",
    "num_samples",
    "train_size",
    "epochs",
    "internal_r2",
)


def current_run_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    models: Sequence[str] = LOGGED_MODELS,
) -> DataFrame:
    """Return the latest version of each recognized file, with a version count and readable flag."""
    return _quarantine_unreadable_files(
        get_latest_files(_files(spark, data_dir, folder, models)), output_dir
    )


def collect_run_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    models: Sequence[str] = LOGGED_MODELS,
) -> DataFrame:
    """Return test results with one row per study, profession and model."""
    files = _files(spark, data_dir, folder, models)
    if folder:
        _warn_unknown_models(files)
    parsed_df = run_results.parse_evaluation_files(files)
    return run_results.build_evaluations(
        _quarantine_unreadable_files(parsed_df, output_dir)
    )


def best_model_per_profession(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    models: Sequence[str] = LOGGED_MODELS,
) -> DataFrame:
    """Return the model with the highest test R² for each study and profession."""
    return run_results.select_best_models(
        _load_evaluations(spark, data_dir, folder, models), models
    )


def best_metrics(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    models: Sequence[str] = LOGGED_MODELS,
) -> DataFrame:
    """Return each study's run count, highest R² (floored at 0) and lowest MAE."""
    agg_columns = aliased_columns(
        runs="count(*)", best_r2="greatest(max(r2), 0D)", best_mae="min(mae)"
    )
    return (
        _load_evaluations(spark, data_dir, folder, models)
        .groupBy("study_id")
        .agg(*agg_columns)
    )


def metric_matrix(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    models: Sequence[str] = LOGGED_MODELS,
) -> DataFrame:
    """Pivot each study's R² and MAE into a profession-by-model matrix, filling nulls with 0."""

    def build_metric_expr(profession: str, metric: str, model: str) -> str:
        predicate = f"profession = '{profession}' AND model_name = {literal(model)}"
        return f"nvl(max({metric}) FILTER (WHERE {predicate}), 0D)"

    row_structs = ", ".join(
        record(
            profession=f"'{profession}'",
            metric=f"'{metric}'",
            **{model: build_metric_expr(profession, metric, model) for model in models},
        )
        for profession in PROFESSIONS
        for metric in ("r2", "mae")
    )
    grouped_by_study = _load_evaluations(spark, data_dir, folder, models).groupBy(
        "study_id"
    )
    matrices_df = grouped_by_study.agg(*aliased_columns(lines=f"array({row_structs})"))
    return matrices_df.selectExpr("study_id", "inline_outer(lines)")


def training_curves(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    models: Sequence[str] = LOGGED_MODELS,
) -> DataFrame:
    """Return training history per run and epoch, flagging improvements in validation loss."""
    return run_results.epochs(_files(spark, data_dir, folder, models))


def early_stop_points(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    patience: int = 15,
    models: Sequence[str] = LOGGED_MODELS,
) -> DataFrame:
    """Simulate early stopping on each stored run and return its stop epoch and best epoch."""
    return run_results.find_early_stopping_points(
        _files(spark, data_dir, folder, models), patience
    )


def augmentation_lift(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare each stored augmentation run with the first unaugmented run for its profession."""
    runs_df = run_results.augmentation_runs(_files(spark, data_dir, folder))
    # Each window partition comes from a single file, which bounds its size.
    baseline_expr = """min_by(r2, if(augmentation = 'none', run_no, NULL))
        OVER (PARTITION BY study_id, profession)"""
    with_baseline_df = with_columns(
        runs_df.drop("epochs", "mae", "rmse"), baseline_r2=baseline_expr
    )
    lift_columns = aliased_columns(
        r2_lift="r2 - baseline_r2", lift_pct=_lift_pct_expr("r2", "baseline_r2")
    )
    return with_baseline_df.select("*", *lift_columns)


def augmentation_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write baseline, best and all augmentation runs per study and profession as nested JSON."""
    runs_df = run_results.augmentation_runs(_files(spark, data_dir, folder))
    run_struct = "struct(run_no, augmentation, train_size, r2)"
    # Each group comes from a single file, which bounds the size of collect_list.
    summaries_df = runs_df.groupBy("study_id", "profession").agg(
        *aliased_columns(
            baseline=f"min({run_struct}) FILTER (WHERE augmentation = 'none')",
            best=f"max_by({run_struct}, struct(r2, -run_no)) FILTER (WHERE r2 IS NOT NULL)",
            all_runs=f"sort_array(collect_list({run_struct}))",
        )
    )
    summaries_df = with_columns(
        summaries_df, improvement_pct=_lift_pct_expr("best.r2", "baseline.r2")
    )
    path = f"{resolve_output_folder(spark, output_dir, 'results')}/augmentation_summary"
    write_json_lines(summaries_df, path)
    return spark.read.schema(summaries_df.schema).json(path)


def generalization_gap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write a CSV comparing the internal and external metrics of stored hold-out studies."""
    runs_df = run_results.parse_holdout_runs(_files(spark, data_dir, folder))
    comparison_columns = aliased_columns(
        r2_gap="external_r2 - internal_r2",
        internal_band=r2_band("internal_r2"),
        external_band=r2_band("external_r2"),
    )
    return _publish(
        runs_df.select("*", *comparison_columns), output_dir, "generalization_gap"
    )


def all_runs_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    models: Sequence[str] = LOGGED_MODELS,
) -> DataFrame:
    """Write test, augmentation and hold-out runs as one flat CSV table for comparison."""
    return _publish(
        _union_all_runs(_files(spark, data_dir, folder, models)), output_dir, "all_runs"
    )


def study_documents(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    models: Sequence[str] = LOGGED_MODELS,
) -> DataFrame:
    """Return one JSON document per study for serving, with its runs grouped by kind."""
    run_struct = f"struct(run_no, profession, variant_name, {', '.join(_RUN_METRICS)})"
    # A study's runs come from at most eleven files, which bounds the size of collect_list.
    run_list_exprs = {
        kind: f"sort_array(collect_list({run_struct}) FILTER (WHERE kind = '{kind}'))"
        for kind in ("test_results", "augmentation", "external")
    }
    grouped_by_study = _union_all_runs(_files(spark, data_dir, folder, models)).groupBy(
        "study_id"
    )
    return grouped_by_study.agg(
        *aliased_columns(document=f"to_json({record(**run_list_exprs)})")
    )


def _union_all_runs(files: DataFrame) -> DataFrame:
    evaluations_df = run_results.build_evaluations(
        run_results.parse_evaluation_files(files)
    )
    augmentation_df = run_results.augmentation_runs(files)
    holdout_df = with_columns(
        run_results.parse_holdout_runs(files), r2="external_r2", mae="external_mae"
    )
    run_dfs = [
        with_columns(evaluations_df, kind="'test_results'", variant_name="model_name"),
        with_columns(
            augmentation_df, kind="'augmentation'", variant_name="augmentation"
        ),
        with_columns(holdout_df, kind="'external'", variant_name="method"),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), run_dfs
    ).selectExpr(
        "study_id",
        "kind",
        "profession",
        "variant_name",
        "nvl(run_no, 0) AS run_no",
        *_RUN_METRICS,
    )


def _files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    models: Sequence[str] = LOGGED_MODELS,
) -> RunFiles:
    if folder:
        return RunFiles(read_run_files_from_folder(spark, folder), models)
    return RunFiles(read_table(spark, data_dir, "run_files"), models)


def _warn_unknown_models(files: RunFiles) -> None:
    is_known = is_in("file_name", files.roles)
    is_unknown_result = f"endswith(file_name, '_test_results.json') AND NOT {is_known}"
    if (
        skipped_files := files.rows.filter(is_unknown_result)
        .select("file_name")
        .distinct()
        .take(_MAX_NAMES_IN_WARNING)
    ):
        names = ", ".join(sorted(row.file_name for row in skipped_files))
        log.warning(
            "Skipping results of professions or models not asked for, such as %s", names
        )


def _load_evaluations(
    spark: SparkSession, data_dir: str, folder: str | None, models: Sequence[str]
) -> DataFrame:
    files = _files(spark, data_dir, folder, models)
    return run_results.build_evaluations(run_results.parse_evaluation_files(files))


def _lift_pct_expr(r2: str, baseline: str) -> str:
    return f"try_divide(100 * ({r2} - {baseline}), {baseline})"


def _quarantine_unreadable_files(
    latest_files_df: DataFrame, output_dir: str | None
) -> DataFrame:
    """List the unreadable files under ``unreadable_files``, parsing all files only once."""
    materialized_df = materialize(latest_files_df)
    folder = resolve_output_folder(latest_files_df.sparkSession, output_dir, "results")
    unreadable_df = materialized_df.filter("NOT readable").select(
        "study_id", "file_name", "file_id"
    )
    write_parquet(unreadable_df, f"{folder}/unreadable_files")
    return materialized_df


def _publish(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    materialized_df = materialize(rows)
    write_csv(
        materialized_df,
        f"{resolve_output_folder(rows.sparkSession, output_dir, 'results')}/{name}",
    )
    return materialized_df
