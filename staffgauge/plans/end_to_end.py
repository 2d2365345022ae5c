"""Resumable pipeline from the raw tables to each district's staffing surplus or deficit."""

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import (
    ALL_PROFESSIONS,
    DISTRICT_KEYS,
    validate_choices,
    select_features,
)
from staffgauge.functions.expressions import aliased_columns
from staffgauge.functions.ratings import assessment
from staffgauge.models.fitting import TrainSettings
from staffgauge.models.norm_model import DEFAULT_FAMILY, FAMILIES, NormModel, fit_models
from staffgauge.models.scoring import score_inputs
from staffgauge.operators import reports
from staffgauge.operators.feature_sets import pack_features
from staffgauge.operators.features import (
    get_available_features,
    build_inputs_from_feature_table,
)
from staffgauge.operators.training_sets import clean_and_split
from staffgauge.plans.features import build_feature_tables, load_feature_tables
from staffgauge.plans.release import publish_norms
from staffgauge.plans.training import fit_and_save, load_models, save_and_reload
from staffgauge.sources.datasets import write_csv, write_parquet
from staffgauge.storage import materialize, resolve_output_folder

STAGES = ("features", "training", "scoring", "reporting")

_SCORED_COLUMNS = ("profession", *DISTRICT_KEYS, "split", "headcount", "prediction")


def staffing_norms_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_at: str = STAGES[0],
    family: str = DEFAULT_FAMILY,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Build features, train the norm models, score every district, and count surpluses and deficits.

    Each stage reads only what earlier stages wrote to ``output_dir``, so a later run can resume
    from any stage with ``start_at``.
    """
    validate_choices("stage", [start_at], STAGES)
    validate_choices("model", [family], FAMILIES)
    folder = resolve_output_folder(spark, output_dir, "norms")
    stages = STAGES[STAGES.index(start_at) :]
    if "features" in stages:
        build_feature_tables(spark, data_dir, f"{folder}/features")
    if "scoring" in stages:
        inputs = materialize(
            build_inputs_from_feature_table(
                load_feature_tables(spark, f"{folder}/features")
            )
        )
        if "training" in stages:
            models = save_and_reload(
                spark, f"{folder}/models", _fit(inputs, family, settings)
            )
        else:
            models = load_models(spark, f"{folder}/models", ALL_PROFESSIONS, [family])
        assessed = score_inputs(inputs, models).select(
            *_SCORED_COLUMNS, *aliased_columns(**assessment())
        )
        write_parquet(assessed, f"{folder}/scored", folder_per="profession")
    scored = spark.read.parquet(f"{folder}/scored").select(
        *_SCORED_COLUMNS, *assessment()
    )
    write_csv(reports.summarize_statuses(scored), f"{folder}/status_counts")
    return scored


def learned_analysis_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Publish the analysis tables using one model family's norms instead of logged estimates.

    Models are loaded from ``model_dir`` if given, or else fitted and saved under ``models``.
    """
    folder = resolve_output_folder(spark, output_dir, "analysis")
    if model_dir:
        models = load_models(spark, model_dir, ALL_PROFESSIONS, [family])
    else:
        models = fit_and_save(spark, data_dir, f"{folder}/models", [family], settings)
    return publish_norms(spark, data_dir, models, folder).analysis


def _fit(inputs: DataFrame, family: str, settings: TrainSettings) -> list[NormModel]:
    features = get_available_features(inputs, select_features(strict=settings.strict))
    datasets = clean_and_split(
        pack_features(inputs, features), features, settings.seed, strict=settings.strict
    )
    return fit_models(datasets, [family], settings)
