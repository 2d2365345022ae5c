"""Training and evaluation jobs: fit norm models, save them, and test them on held-out districts."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from staffgauge.domain import (
    ALL_PROFESSIONS,
    DISTRICT_KEYS,
    PROFESSIONS,
    STATUSES,
    validate_choices,
)
from staffgauge.functions.expressions import case_when, aliased_columns, is_in
from staffgauge.functions.metrics import headcount_metrics
from staffgauge.functions.ratings import relative_status, status_counts
from staffgauge.models.fitting import Run, TrainSettings
from staffgauge.models.layers import ARCHITECTURES
from staffgauge.models.norm_model import (
    DEFAULT_FAMILY,
    FAMILIES,
    NormModel,
    CheckpointSettings,
    TrainingStopped,
    group_by_trainer,
    fit_models,
    iter_fitted_models,
    load_model,
    load_checkpoint_model,
    save_model,
)
from staffgauge.models.scoring import score, score_inputs, score_requests
from staffgauge.operators.augment import METHODS
from staffgauge.operators.cleaning import clean, fit_cleaning
from staffgauge.operators.features import build_inputs_from_raw
from staffgauge.operators.ranking import mark_best
from staffgauge.operators.residuals import compute_residual_histogram
from staffgauge.operators.splits import ALL_TRAIN
from staffgauge.operators.training_sets import TrainingSets
from staffgauge.plans.preparation import materialize_model_inputs, training_sets
from staffgauge.session import create_local_dataframe, run_concurrently
from staffgauge.sources.datasets import write_csv, write_parquet
from staffgauge.sources.tables import read_sources, read_table
from staffgauge.storage import (
    PathAllocator,
    materialize,
    resolve_output_folder,
    write_document,
)

log = logging.getLogger(__name__)

GRID_FAMILIES = ("ridge", "splines", "forest")

_GRID_SCHEMA = """
    profession STRING, family_no INT, family STRING, input_dim INT,
    train_rows BIGINT, validation_rows BIGINT, test_rows BIGINT, model_size BIGINT,
    val_mse DOUBLE, test_mse DOUBLE, test_mae DOUBLE, test_r2 DOUBLE
"""
_CURVE_SCHEMA = """
    profession STRING, round_no INT, train_loss DOUBLE, val_loss DOUBLE, val_mae DOUBLE,
    val_r2 DOUBLE, validation_rows BIGINT, is_best BOOLEAN
"""
_SCHEDULE_SCHEMA = """
    profession STRING, epoch INT, train_loss DOUBLE, val_loss DOUBLE, val_mae DOUBLE,
    val_r2 DOUBLE, lr DOUBLE, optimizer_steps BIGINT, is_best BOOLEAN
"""


class TrainingResult(NamedTuple):
    """A model reloaded from its saved artifacts, together with its run record."""

    model: NormModel
    record: dict


def timestamp() -> str:
    """Return the current UTC time in ISO 8601 format for run records."""
    return datetime.now(UTC).isoformat(timespec="seconds")


def load_training_sets(
    spark: SparkSession,
    data_dir: str,
    settings: TrainSettings,
    professions: Sequence[str] = ALL_PROFESSIONS,
) -> TrainingSets:
    """Load the training sets for a run with the given settings."""
    return training_sets(spark, data_dir, professions, settings.seed, settings.strict)


def save_and_reload(
    spark: SparkSession, folder: str, models: Sequence[NormModel]
) -> list[NormModel]:
    """Save each model and its training history, and return the reloaded models."""

    def round_trip_model(model: NormModel) -> NormModel:
        save_model(spark, folder, model)
        write_document(
            spark, f"{folder}/{model.run.name}_history.json", model.history.as_arrays()
        )
        return load_model(spark, folder, model.run)

    return run_concurrently(
        spark, (partial(round_trip_model, model) for model in models)
    )


def fit_and_save(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    families: Sequence[str],
    settings: TrainSettings,
) -> list[NormModel]:
    """Fit and save each model family for every profession, and return the reloaded models."""
    validate_choices("model", families, FAMILIES)
    fitted = fit_models(
        load_training_sets(spark, data_dir, settings), families, settings
    )
    return save_and_reload(spark, model_dir, fitted)


def load_models(
    spark: SparkSession,
    model_dir: str,
    professions: Sequence[str],
    families: Sequence[str],
) -> list[NormModel]:
    """Load the requested models. Warn about missing ones, and raise if none are found."""
    validate_choices("profession", professions, PROFESSIONS)
    validate_choices("model", families, FAMILIES)
    runs = [
        Run(profession, family) for profession in professions for family in families
    ]
    models = run_concurrently(
        spark, (partial(load_model, spark, model_dir, run) for run in runs)
    )
    if not any(models):
        raise FileNotFoundError(f"None of the models asked for is saved in {model_dir}")
    if missing := [run.name for run, model in zip(runs, models) if model is None]:
        log.warning(
            "Skipping models that aren't saved in %s: %s", model_dir, ", ".join(missing)
        )
    return [model for model in models if model]


def train_and_evaluate(
    datasets: TrainingSets,
    families: Sequence[str],
    settings: TrainSettings,
    output_dir: str | None,
    **extra_config,
) -> list[TrainingResult]:
    """Fit, save, reload and evaluate every family for every profession, and write the run records.

    Each run is saved and evaluated as soon as it finishes, so a slow or failing run doesn't block
    the others from being saved. ``extra_config`` is merged into each record's config.
    """
    spark = datasets.rows.sparkSession
    groups = group_by_trainer(families)
    folder = resolve_output_folder(spark, output_dir, "models")
    scaling = datasets.fit_scaling()

    def save_and_evaluate(fitted: Sequence[NormModel]) -> list[TrainingResult]:
        models = save_and_reload(spark, folder, fitted)
        grouped = score(datasets.rows.filter("split = 'test'"), models).groupBy(
            "profession", "family"
        )
        metrics = grouped.agg(
            *aliased_columns(**headcount_metrics("mse", "mae", "r2"))
        ).collect()
        metrics_by_run = {Run(row.profession, row.family): row for row in metrics}
        config = {**asdict(settings), **extra_config}
        results = [
            TrainingResult(
                model, _build_run_record(model, metrics_by_run[model.run], config)
            )
            for model in models
        ]
        for model, record in results:
            write_document(spark, f"{folder}/{model.run.name}_results.json", record)
        return results

    def train_group(group: Sequence[str]) -> list[TrainingResult]:
        completed = iter_fitted_models(
            datasets, group, settings, scaling, _get_progress_files(output_dir)
        )
        return list(
            chain.from_iterable(
                run_concurrently(
                    spark, (partial(save_and_evaluate, fitted) for fitted in completed)
                )
            )
        )

    return list(
        chain.from_iterable(
            run_concurrently(spark, (partial(train_group, g) for g in groups))
        )
    )


def train_norm_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profession: str = "veteriner",
    family: str = DEFAULT_FAMILY,
    settings: TrainSettings = TrainSettings(),
    augmentation: Sequence[str] = (),
    factor: float = 1.0,
) -> DataFrame:
    """Train one profession's norm model with early stopping, and score every district."""
    validate_choices("model", [family], FAMILIES)
    validate_choices("augmentation method", augmentation, METHODS)
    datasets = load_training_sets(spark, data_dir, settings, [profession])
    [(model, _)] = train_and_evaluate(
        datasets.augmented(augmentation, factor) if augmentation else datasets,
        [family],
        settings,
        output_dir,
        augmentation=list(augmentation),
        factor=factor,
    )
    history = model.history
    round_cols = aliased_columns(
        best_round=str(history.best_round), rounds_trained=str(len(history.rounds))
    )
    return score(datasets.rows, [model]).select(
        *DISTRICT_KEYS, "split", "headcount", "prediction", *round_cols
    )


def train_model_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] = GRID_FAMILIES,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Train several model families on the same split, and flag the best one per profession."""
    validate_choices("model", families, FAMILIES)
    datasets = load_training_sets(spark, data_dir, settings)
    results = train_and_evaluate(datasets, families, settings, output_dir)
    grid_rows = (
        {
            **record,
            "family": model.run.family,
            "family_no": families.index(model.run.family) + 1,
        }
        for model, record in results
    )
    grid_df = create_local_dataframe(spark, grid_rows, _GRID_SCHEMA)
    return mark_best(grid_df, ["profession"], "test_r2 DESC, family_no")


def train_network_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Train the grid of three neural networks. A profession's networks share passes over the data."""
    return train_model_grid(spark, data_dir, output_dir, ARCHITECTURES, settings)


def train_neural_networks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profession: str = "veteriner",
    networks: Sequence[str] = ARCHITECTURES,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Train the neural networks on one profession, and score every district with each of them."""
    validate_choices("network", networks, ARCHITECTURES)
    datasets = load_training_sets(spark, data_dir, settings, [profession])
    folder = resolve_output_folder(spark, output_dir, "models")
    fitted = fit_models(datasets, networks, settings, _get_progress_files(output_dir))
    models = save_and_reload(spark, folder, fitted)
    size_expr = case_when(
        "family", {model.run.family: f"{model.regressor.size}L" for model in models}
    )
    return score(datasets.rows, models).selectExpr(
        "family AS network",
        *DISTRICT_KEYS,
        "split",
        "headcount",
        "prediction",
        f"{size_expr} AS parameter_count",
    )


def train_network(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    profession: str = "veteriner",
    network: str = "mlp",
    stop_after: int | None = None,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Train one network, resuming from the checkpoint in ``model_dir`` if there is one.

    ``stop_after`` interrupts training after that epoch, leaving the files as a crash would. Every
    district is scored with the best saved network.
    """
    validate_choices("network", [network], ARCHITECTURES)
    datasets = load_training_sets(spark, data_dir, settings, [profession])
    try:
        fitted = fit_models(
            datasets, [network], settings, CheckpointSettings(model_dir, stop_after)
        )
        [model] = save_and_reload(spark, model_dir, fitted)
    except TrainingStopped:
        model = load_checkpoint_model(spark, model_dir, Run(profession, network))
    history = model.history
    return score(datasets.rows, [model]).select(
        *(*DISTRICT_KEYS, "split", "headcount", "prediction"),
        *aliased_columns(
            best_epoch=str(history.best_round), last_epoch=str(len(history.rounds))
        ),
        lit(history.best.val_loss).cast("double").alias("val_mse"),
    )


def resume_network_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 10,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Simulate crash recovery: interrupt a network's training, resume it, and return both results.

    Each simulation starts from scratch in a new subfolder of ``output_dir``.
    """
    folder = PathAllocator(spark).make(
        f"{resolve_output_folder(spark, output_dir, 'models')}/rehearsal"
    )
    stopped_df = train_network(
        spark, data_dir, folder, stop_after=stop_after, settings=settings
    )
    finished_df = train_network(spark, data_dir, folder, settings=settings)
    first_stage_df = stopped_df.selectExpr("'stopped' AS stage", "*")
    return first_stage_df.union(finished_df.selectExpr("'finished' AS stage", "*"))


def validation_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Return each profession's metrics per training round, with the best round flagged."""
    validate_choices("model", [family], FAMILIES)
    datasets = load_training_sets(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir, "models")
    models = save_and_reload(spark, folder, fit_models(datasets, [family], settings))
    return create_local_dataframe(
        spark, _build_history_rows(models, "round_no"), _CURVE_SCHEMA
    )


def network_training_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    professions: Sequence[str] = ALL_PROFESSIONS,
    network: str = "mlp",
    settings: TrainSettings = TrainSettings(learning_rate=1e-3, batch_size=32),
) -> DataFrame:
    """Train a network per profession, and return each epoch's metrics, learning rate and steps.

    ``lr`` is the learning rate for the next epoch, halved when validation plateaus. On improvement,
    the network and optimizer are checkpointed before that epoch begins. A restarted job resumes.
    """
    validate_choices("network", [network], ARCHITECTURES)
    datasets = load_training_sets(spark, data_dir, settings, professions)
    folder = resolve_output_folder(spark, output_dir, "models")
    fitted = fit_models(datasets, [network], settings, CheckpointSettings(folder))
    epoch_rows = _build_history_rows(save_and_reload(spark, folder, fitted), "epoch")
    return create_local_dataframe(spark, epoch_rows, _SCHEDULE_SCHEMA)


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    professions: Sequence[str] = ALL_PROFESSIONS,
    families: Sequence[str] = tuple(FAMILIES),
    histogram_bins: int | None = None,
) -> DataFrame:
    """Evaluate saved models on their test splits, using only their artifacts and the raw tables.

    Writes ``<profession>_<model>_test_results.json``. Missing models are skipped. If
    ``histogram_bins`` is set, also writes each model's error distribution to ``residual_histogram``.
    """
    models = load_models(spark, model_dir, professions, families)
    inputs_df = build_inputs_from_raw(read_sources(spark, data_dir), professions)
    status = relative_status("headcount", "prediction")
    metric_exprs = headcount_metrics("num_samples", "mae", "rmse", "r2", "mape")
    count_exprs = status_counts("surplus", "deficit", "balanced", status=status)
    scored_df = score_inputs(inputs_df, models, only="test")
    folder = resolve_output_folder(spark, output_dir, "results")
    if histogram_bins:
        scored_df = materialize(
            scored_df.selectExpr("*", "headcount - prediction AS residual")
        )
        histogram_df = compute_residual_histogram(
            scored_df, ["profession", "family"], histogram_bins
        )
        write_csv(histogram_df, f"{folder}/residual_histogram")
    metrics_df = scored_df.groupBy("profession", "family").agg(
        *aliased_columns(**metric_exprs, **count_exprs)
    )
    results = [row.asDict() for row in metrics_df.collect()]
    for result in results:
        run = Run(result["profession"], result["family"])
        document = {
            "profession": run.dataset,
            "model": run.family,
            **{name: result[name] for name in metric_exprs},
            "classification_counts": {
                STATUSES[name]: result[name] for name in count_exprs
            },
        }
        write_document(spark, f"{folder}/{run.name}_test_results.json", document)
    return create_local_dataframe(spark, results).withColumnRenamed(
        "family", "model_name"
    )


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Fit and save one model per profession, then evaluate the models from their saved artifacts."""
    folder = resolve_output_folder(spark, output_dir, "evaluation")
    model_dir = f"{folder}/models"
    fit_and_save(spark, data_dir, model_dir, [family], settings)
    return evaluate_models(
        spark, data_dir, model_dir, f"{folder}/results", families=[family]
    )


def fit_linear_norms(
    spark: SparkSession, data_dir: str, model_dir: str
) -> tuple[DataFrame, list[NormModel]]:
    """Fit a ridge model per profession on all districts. Return the training rows and saved models."""
    inputs_df, features = materialize_model_inputs(spark, data_dir)
    cleaning = fit_cleaning(inputs_df, features)
    datasets = TrainingSets(
        ALL_TRAIN.assign(clean(inputs_df, cleaning)), cleaning, ALL_TRAIN
    )
    models = fit_models(datasets, ["ridge"], TrainSettings())
    return datasets.rows, save_and_reload(spark, model_dir, models)


def saved_or_linear_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str | None,
    family: str,
) -> list[NormModel]:
    """Load ``family`` from ``model_dir`` if given, or fit linear norms and save them to ``models``."""
    if model_dir:
        return load_models(spark, model_dir, ALL_PROFESSIONS, [family])
    return fit_linear_norms(spark, data_dir, f"{output_dir}/models")[1]


def linear_norm_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every district with the linear norm models, a deterministic baseline."""
    train_df, models = fit_linear_norms(
        spark, data_dir, resolve_output_folder(spark, output_dir, "models")
    )
    return score(train_df, models).select(
        "profession", *DISTRICT_KEYS, "headcount", "prediction"
    )


def predict_requested_norms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    family: str = "ridge",
) -> DataFrame:
    """Predict an integer norm for each planner request, whose features may be incomplete.

    Uses the ``family`` models in ``model_dir`` if given, and otherwise fits linear norm models.
    Requests for a profession without a model are written to ``rejected_requests``.
    """
    folder = resolve_output_folder(spark, output_dir, "requests")
    models = saved_or_linear_models(spark, data_dir, folder, model_dir, family)
    requests_df = read_table(spark, data_dir, "norm_requests")
    has_model = (
        f"nvl({is_in('profession', (model.run.dataset for model in models))}, false)"
    )
    write_parquet(
        requests_df.filter(f"NOT {has_model}").distinct(), f"{folder}/rejected_requests"
    )
    scored_df = score_requests(
        requests_df.filter(has_model).drop("requested_at"), models
    )
    # Deduplicate after scoring, when each request is a few scalars instead of a feature array.
    return scored_df.dropDuplicates(["request_id", "profession"])


def _get_progress_files(output_dir: str | None) -> CheckpointSettings | None:
    """Return checkpoint settings only for an explicit ``output_dir``, which a later run can find."""
    return CheckpointSettings(output_dir) if output_dir else None


def _build_history_rows(models: Sequence[NormModel], round_col: str) -> list[dict]:
    return [
        {
            "profession": model.run.dataset,
            round_col: round_no,
            **metrics._asdict(),
            "validation_rows": model.split.sizes["validation"],
            "is_best": round_no == model.history.best_round,
        }
        for model in models
        for round_no, metrics in enumerate(model.history.rounds, start=1)
    ]


def _build_run_record(model: NormModel, test_metrics: Row, config: dict) -> dict:
    best = model.history.best
    return {
        "profession": model.run.dataset,
        "model": model.run.family,
        "input_dim": len(model.features),
        **{f"{split}_rows": size for split, size in model.split.sizes.items()},
        "model_size": model.regressor.size,
        "rounds_trained": len(model.history.rounds),
        "best_round": model.history.best_round,
        "val_mse": best.val_loss,
        "val_mae": best.val_mae,
        "val_r2": best.val_r2,
        "test_mse": test_metrics.mse,
        "test_mae": test_metrics.mae,
        "test_r2": test_metrics.r2,
        "training_time_seconds": model.seconds,
        "timestamp": timestamp(),
        "config": config,
    }
