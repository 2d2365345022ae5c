"""Jobs that evaluate, explain and release saved models, and use them to score other registers.

Each job loads its models from ``model_dir`` without retraining. If ``model_dir`` is not given, it
first trains them and saves them under ``models`` in its output folder.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import ALL_PROFESSIONS, DISTRICT_KEYS, JOIN_KEYS, NAME_COLUMNS
from staffgauge.functions.expressions import aliased_columns, is_in
from staffgauge.functions.metrics import headcount_metrics
from staffgauge.functions.ratings import assessment, relative_status, status_counts
from staffgauge.models.explanations import compute_group_effects, rank_feature_groups
from staffgauge.models.fitting import Run, TrainSettings
from staffgauge.models.norm_model import DEFAULT_FAMILY, FAMILIES, NormModel
from staffgauge.models.scoring import score, score_inputs
from staffgauge.operators import gaps, run_results
from staffgauge.operators.cleaning import clean, fit_cleaning
from staffgauge.operators.features import build_inputs_from_raw
from staffgauge.operators.joins import create_lookup_table
from staffgauge.operators.residuals import bin_residuals
from staffgauge.plans.features import build_feature_tables
from staffgauge.plans.importing import import_tables
from staffgauge.plans.preparation import materialize_feature_vectors
from staffgauge.plans.reports import write_analysis_tables
from staffgauge.plans.results import collect_run_results
from staffgauge.plans.training import (
    GRID_FAMILIES,
    evaluate_models,
    fit_and_save,
    load_models,
    saved_or_linear_models,
)
from staffgauge.sources.datasets import write_csv, write_parquet
from staffgauge.sources.tables import read_sources
from staffgauge.storage import materialize, resolve_output_folder, write_document

_RATED_STATUSES = ("surplus", "deficit", "balanced")
_MODEL_KEYS = ["profession", "model_name"]


class PublishedNorms(NamedTuple):
    """Predictions per district and profession, and the analysis table derived from them."""

    scored: DataFrame
    analysis: DataFrame


def publish_norms(
    spark: SparkSession, data_dir: str, models: Sequence[NormModel], folder: str
) -> PublishedNorms:
    """Score all districts with one model per profession, and write the analysis tables."""
    sources = read_sources(spark, data_dir)
    scored_df = score_inputs(build_inputs_from_raw(sources), models)
    scored_df = materialize(
        scored_df.select(
            "profession", *DISTRICT_KEYS, "split", "headcount", "prediction"
        )
    )
    analysis_df = gaps.build_analysis_table(sources, gaps.pivot_predictions(scored_df))
    return PublishedNorms(scored_df, write_analysis_tables(analysis_df, folder))


def publish_best_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    families: Sequence[str] = (),
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Evaluate saved models and publish the analysis tables using each profession's best model.

    Model selection uses the metrics written under ``results``, with ties broken by family order.
    ``families`` defaults to all saved families if ``model_dir`` is given, or else the model grid.
    """
    folder = resolve_output_folder(spark, output_dir, "release")
    families = families or (tuple(FAMILIES) if model_dir else GRID_FAMILIES)
    if model_dir:
        models = load_models(spark, model_dir, ALL_PROFESSIONS, families)
    else:
        model_dir = f"{folder}/models"
        models = fit_and_save(spark, data_dir, model_dir, families, settings)
    evaluate_models(spark, data_dir, model_dir, f"{folder}/results", families=families)

    results_df = collect_run_results(
        spark, data_dir, folder, f"{folder}/results", families
    )
    is_saved = is_in(
        "concat(profession, '_', model_name)", (model.run.name for model in models)
    )
    best_runs_df = run_results.select_best_models(
        results_df.filter(is_saved), families
    ).selectExpr(*_MODEL_KEYS, "candidates", "r2 AS test_r2")
    best_runs = {
        Run(row.profession, row.model_name): row.asDict()
        for row in best_runs_df.collect()
    }

    best_models = [model for model in models if model.run in best_runs]
    scored_df, analysis_df = publish_norms(spark, data_dir, best_models, folder)
    sizes_df = analysis_df.select(*DISTRICT_KEYS, *NAME_COLUMNS, *gaps.SIZE_COLUMNS)
    df = scored_df.join(
        create_lookup_table(spark, [*best_runs.values()]), "profession"
    ).join(sizes_df, JOIN_KEYS)
    result_columns = (
        "split",
        "headcount",
        "prediction",
        *aliased_columns(**assessment()),
    )
    return df.select(
        "profession", *sizes_df.columns, *best_runs_df.columns[1:], *result_columns
    )


def evaluation_residuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    professions: Sequence[str] = ALL_PROFESSIONS,
    families: Sequence[str] = (DEFAULT_FAMILY,),
    bins: int = 30,
) -> DataFrame:
    """Return the prediction, residual, status and histogram bin per test district and saved model.

    Writes these rows to ``test_districts``, and each model's bins, mean residual and status
    proportions to ``residual_histogram``.
    """
    folder = resolve_output_folder(spark, output_dir, "evaluation")
    if not model_dir:
        model_dir = f"{folder}/models"
        fit_and_save(spark, data_dir, model_dir, families, TrainSettings())
    models = load_models(spark, model_dir, professions, families)
    inputs_df = build_inputs_from_raw(
        read_sources(spark, data_dir), professions, NAME_COLUMNS
    )
    residuals_df = score_inputs(inputs_df, models, only="test").selectExpr(
        *(
            "profession",
            "family AS model_name",
            *DISTRICT_KEYS,
            *NAME_COLUMNS,
            "headcount",
            "prediction",
        ),
        "headcount - prediction AS residual",
        f"{relative_status('headcount', 'prediction')} AS status",
    )
    districts_df, histogram_df = bin_residuals(
        materialize(residuals_df), _MODEL_KEYS, bins
    )
    write_parquet(districts_df, f"{folder}/test_districts", folder_per=_MODEL_KEYS)
    share_exprs = {
        f"{name}_share": f"{n} / count(*)"
        for name, n in status_counts(*_RATED_STATUSES).items()
    }
    status_shares_df = districts_df.groupBy(_MODEL_KEYS).agg(
        *aliased_columns(**share_exprs)
    )
    write_csv(
        histogram_df.join(status_shares_df, _MODEL_KEYS), f"{folder}/residual_histogram"
    )
    return districts_df


def explain_norms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    family: str = "ridge",
) -> DataFrame:
    """Compute each feature group's effect on every district's prediction.

    Writes these rows to ``explained``, and each profession's groups ranked by mean absolute effect
    to ``group_ranking``. Uses the linear norm models if ``model_dir`` is not given.
    """
    folder = resolve_output_folder(spark, output_dir, "explanations")
    models = saved_or_linear_models(spark, data_dir, folder, model_dir, family)
    inputs_df = build_inputs_from_raw(
        read_sources(spark, data_dir), [model.run.dataset for model in models]
    )
    effects_df = materialize(compute_group_effects(inputs_df, models))
    write_parquet(effects_df, f"{folder}/explained", folder_per="profession")
    write_csv(rank_feature_groups(effects_df), f"{folder}/group_ranking")
    return effects_df


def score_imported_districts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    folder: str | None = None,
    family: str = "ridge",
) -> DataFrame:
    """Import another register's exports and score its districts with this register's models.

    Exports are read from the ``exports`` table, or from ``folder`` if given. Imputation and
    clipping are fitted on the imported data, while scaling uses each model's training statistics.
    Uses the linear norm models if ``model_dir`` is not given.
    """
    output_dir = resolve_output_folder(spark, output_dir, "imported")
    models = saved_or_linear_models(spark, data_dir, output_dir, model_dir, family)
    import_dir = f"{output_dir}/tables"
    import_tables(spark, data_dir, import_dir, folder)
    build_feature_tables(spark, import_dir, f"{output_dir}/features")

    model_features = {model.run.dataset: model.features for model in models}
    raw_df = build_inputs_from_raw(
        read_sources(spark, import_dir), list(model_features), NAME_COLUMNS
    )
    inputs_df, features = materialize_feature_vectors(raw_df, model_features)
    scored_df = score(clean(inputs_df, fit_cleaning(inputs_df, features)), models)
    result_columns = ("headcount", "prediction", *aliased_columns(**assessment()))
    results_df = materialize(
        scored_df.select("profession", *DISTRICT_KEYS, *NAME_COLUMNS, *result_columns)
    )
    write_parquet(results_df, f"{output_dir}/scored", folder_per="profession")
    metric_columns = aliased_columns(
        **headcount_metrics(), **status_counts(*_RATED_STATUSES)
    )
    metric_rows = results_df.groupBy("profession").agg(*metric_columns).collect()
    summary = {row.profession: row.asDict() for row in metric_rows}
    write_document(spark, f"{output_dir}/imported_results.json", summary)
    return results_df
