"""Studies that evaluate data augmentation and how norm models generalize to unseen districts."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import (
    COMMON_FEATURES,
    HELD_OUT_PROVINCES,
    HOLDOUT_METHODS,
    PROFESSIONS,
    validate_choices,
)
from staffgauge.functions.expressions import (
    aliased_columns,
    position_in,
    string_array,
    with_columns,
)
from staffgauge.functions.metrics import headcount_metrics
from staffgauge.models.fitting import TrainSettings
from staffgauge.models.norm_model import DEFAULT_FAMILY, FAMILIES, NormModel, fit_models
from staffgauge.models.scoring import score
from staffgauge.operators.augment import (
    DEFAULT_METHODS,
    Augmenter,
    AugmentSettings,
    rows_per_method,
    with_synthetic_rows,
)
from staffgauge.operators.cleaning import clean, fit_cleaning
from staffgauge.operators.feature_sets import FeatureSets, dataset_lookup_expr
from staffgauge.operators.features import build_inputs_from_raw
from staffgauge.operators.ranking import mark_best
from staffgauge.operators.splits import NESTED_FRACTIONS, is_held_out
from staffgauge.operators.training_sets import TrainingSets, clean_and_split
from staffgauge.plans.preparation import fit_province_split, materialize_feature_vectors
from staffgauge.plans.training import load_training_sets, timestamp
from staffgauge.session import create_local_dataframe, run_concurrently
from staffgauge.sources.datasets import write_csv
from staffgauge.sources.tables import COMMON_SOURCES, read_sources
from staffgauge.storage import (
    materialize,
    resolve_output_folder,
    read_document,
    write_document,
)

# No augmentation, each method individually, and all methods combined. Ties are broken in this order.
AUGMENTATIONS = ("none", *DEFAULT_METHODS, "all")

_METRICS = ("mae", "rmse", "r2")
_EVALUATION_SPLITS = ("internal", "external")


def augmentation_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    factor: float = 1.0,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Fit each profession's model under five augmentation settings and compare with the baseline.

    Synthetic rows are generated once and reused across settings. All fifteen datasets are
    scaled, fitted and evaluated together.
    """
    validate_choices("model", [family], FAMILIES)
    datasets = _build_augmented_sets(
        load_training_sets(spark, data_dir, settings), factor
    )
    models = fit_models(datasets, [family], settings)
    train_counts = (
        datasets.rows.filter("split = 'train'").groupBy(datasets.by).count().collect()
    )
    scored_df = score(datasets.rows.filter("split = 'test'"), models, datasets.by)
    grouped_by_trial = scored_df.groupBy("profession", "augmentation", datasets.by)
    round_counts = {model.run.dataset: len(model.history.rounds) for model in models}
    runs_df = grouped_by_trial.agg(
        *aliased_columns(**headcount_metrics(*_METRICS))
    ).selectExpr(
        "profession",
        "augmentation",
        f"{dataset_lookup_expr(datasets.by, dict(train_counts), 'BIGINT')} AS train_size",
        f"{dataset_lookup_expr(datasets.by, round_counts, 'INT')} AS rounds",
        *_METRICS,
        "r2 - max(if(augmentation = 'none', r2, NULL)) OVER (PARTITION BY profession) AS r2_lift",
    )
    order_by = f"r2 DESC, {position_in('augmentation', AUGMENTATIONS)}"
    comparison_df = materialize(mark_best(runs_df, ["profession"], order_by))
    results = [row.asDict() for row in comparison_df.collect()]
    results.sort(
        key=lambda run: (run["profession"], AUGMENTATIONS.index(run["augmentation"]))
    )

    folder = resolve_output_folder(spark, output_dir, "study")
    write_csv(comparison_df, f"{folder}/augmentation_comparison")
    write_document(
        spark, f"{folder}/augmentation_summary.json", _summarize_augmentation(results)
    )
    run_records = [{**run, "epochs": run["rounds"]} for run in results]
    write_document(spark, f"{folder}/augmentation_runs.json", run_records)
    return comparison_df


def holdout_studies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    methods: Sequence[str] = HOLDOUT_METHODS,
    provinces: Sequence[str] = HELD_OUT_PROVINCES,
    family: str = DEFAULT_FAMILY,
    settings: TrainSettings = TrainSettings(),
) -> dict[str, DataFrame]:
    """Fit models for each hold-out method and compare internal and external test metrics.

    ``province_based`` holds out whole provinces and ``holdout`` a random 20% of districts. Only
    features describing the district are used, since a new district has no staff or workload data.
    """
    validate_choices("hold-out method", methods, HOLDOUT_METHODS)
    validate_choices("model", [family], FAMILIES)
    raw_df = build_inputs_from_raw(
        read_sources(spark, data_dir, COMMON_SOURCES), also=["il_adi"]
    )
    inputs_df, features = materialize_feature_vectors(
        raw_df, dict.fromkeys(PROFESSIONS, COMMON_FEATURES)
    )

    tables, summary = {}, {}
    for method in methods:
        by_province = method == "province_based"
        if by_province:
            datasets = _build_province_holdout_sets(
                inputs_df, features, provinces, settings.seed
            )
        else:
            datasets = clean_and_split(
                inputs_df, features, settings.seed, NESTED_FRACTIONS, settings.strict
            )
        scope_metrics = _compute_metrics_by_scope(
            datasets, fit_models(datasets, [family], settings), by_province
        )
        profession_metrics = _pivot_metrics_by_split(scope_metrics)
        metadata = {"external_provinces": list(provinces)} if by_province else {}
        summary[method] = {
            profession: {**metrics, **metadata}
            for profession, metrics in profession_metrics.items()
        }
        rows = (
            _build_scope_rows(scope_metrics, profession_metrics)
            if by_province
            else _build_profession_rows(profession_metrics, datasets)
        )
        tables[method] = create_local_dataframe(spark, rows)
    _write_holdout_results(
        spark, resolve_output_folder(spark, output_dir, "study"), summary
    )
    return tables


def province_holdout_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate on the test split and on the held-out provinces, both overall and per province."""
    return holdout_studies(spark, data_dir, output_dir, ["province_based"])[
        "province_based"
    ]


def random_holdout_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate on the test split and on a random 20% of districts held out from training."""
    return holdout_studies(spark, data_dir, output_dir, ["holdout"])["holdout"]


def _build_augmented_sets(datasets: TrainingSets, factor: float) -> TrainingSets:
    """Build one dataset per profession and augmentation setting."""
    train_size = datasets.split.sizes["train"]
    methods = DEFAULT_METHODS
    single_method_quota = rows_per_method(train_size, methods[:1], factor)
    combined_method_quota = rows_per_method(train_size, methods, factor)
    train_df = datasets.rows.filter("split = 'train'")
    augmenter = Augmenter(
        train_df, datasets.features, AugmentSettings(seed=datasets.split.seed)
    )
    synthetic_df = augmenter.synthesize(
        methods, dict.fromkeys(datasets.features, single_method_quota)
    )
    # The "all" setting reuses the first synthetic rows generated by each individual method.
    augmentations_expr = f"""CASE
        WHEN origin = 'original' THEN {string_array(AUGMENTATIONS)}
        WHEN sample_id <= {combined_method_quota} THEN array(origin, 'all')
        ELSE array(origin)
    END"""
    df = materialize(with_synthetic_rows(datasets.rows, synthetic_df))
    df = df.selectExpr("*", f"explode({augmentations_expr}) AS augmentation")
    df = with_columns(df, trial="concat(profession, '_', augmentation)")
    cleaning = {
        f"{profession}_{name}": stats
        for profession, stats in datasets.cleaning.items()
        for name in AUGMENTATIONS
    }
    return replace(datasets, rows=df, cleaning=cleaning, by="trial")


def _summarize_augmentation(results: Sequence[dict]) -> dict:
    summaries = {}
    for profession in PROFESSIONS:
        runs = [run for run in results if run["profession"] == profession]
        best_run = next(run for run in runs if run["is_best"])
        summaries[profession] = {
            "baseline": runs[0],
            "best": best_run,
            "all_runs": runs,
        }
    return {"timestamp": timestamp(), "professions": summaries}


def _build_province_holdout_sets(
    inputs_df: DataFrame, features: FeatureSets, provinces: Sequence[str], seed: int
) -> TrainingSets:
    """Split by province, cleaning internal and external rows separately to prevent data leakage."""
    tagged_df = with_columns(
        inputs_df, side=f"if({is_held_out(provinces)}, 'external', 'internal')"
    )
    # All professions share the same features, so fitting on one profession's rows is enough.
    profession, common_features = next(iter(features.items()))
    districts_df = tagged_df.filter(f"profession = '{profession}'")
    cleaning, split = run_concurrently(
        inputs_df.sparkSession,
        [
            partial(
                fit_cleaning,
                districts_df,
                dict.fromkeys(_EVALUATION_SPLITS, common_features),
                "side",
            ),
            partial(fit_province_split, districts_df, provinces, seed),
        ],
    )
    split_df = split.assign(clean(tagged_df, cleaning, "side"))
    return TrainingSets(split_df, dict.fromkeys(features, cleaning["internal"]), split)


def _compute_metrics_by_scope(
    datasets: TrainingSets, models: Sequence[NormModel], by_province: bool
) -> list[dict]:
    """Compute metrics per profession and split, plus per held-out province if ``by_province``."""
    external_scopes = (
        "array('external', il_adi)" if by_province else "array('external')"
    )
    scope_expr = (
        f"explode(if(split = 'test', array('internal'), {external_scopes})) AS scope"
    )
    scored_df = score(
        datasets.rows.filter("split IN ('test', 'external')"), models
    ).selectExpr("*", scope_expr)
    agg_columns = aliased_columns(districts="count(*)", **headcount_metrics(*_METRICS))
    metric_rows = scored_df.groupBy("profession", "scope").agg(*agg_columns).collect()
    return [row.asDict() for row in sorted(metric_rows)]


def _pivot_metrics_by_split(
    errors: Sequence[dict],
) -> dict[str, dict[str, float | None]]:
    """Pivot metrics to ``internal_*`` and ``external_*`` per profession; empty splits give None."""
    rows_by_key = {(row["profession"], row["scope"]): row for row in errors}
    return {
        profession: {
            f"{split}_{metric}": rows_by_key.get((profession, split), {}).get(metric)
            for split in _EVALUATION_SPLITS
            for metric in _METRICS
        }
        for profession in PROFESSIONS
    }


def _build_scope_rows(
    errors: Sequence[dict], profession_metrics: Mapping[str, dict]
) -> list[dict]:
    internal_r2 = {
        profession: metrics["internal_r2"]
        for profession, metrics in profession_metrics.items()
    }
    return [
        {**row, "r2_gap": row["r2"] - internal_r2[row["profession"]]} for row in errors
    ]


def _build_profession_rows(
    profession_metrics: Mapping[str, dict], datasets: TrainingSets
) -> list[dict]:
    split_sizes = {
        f"{split}_rows": size for split, size in reversed(datasets.split.sizes.items())
    }
    return [
        {
            "profession": profession,
            **split_sizes,
            **metrics,
            "r2_gap": metrics["external_r2"] - metrics["internal_r2"],
        }
        for profession, metrics in profession_metrics.items()
    ]


def _write_holdout_results(
    spark: SparkSession, folder: str, summary: Mapping[str, dict]
) -> None:
    """Upsert results by hold-out method, preserving stored results for the other methods."""
    path = f"{folder}/external_test_results.json"
    summary = {**(read_document(spark, path) or {}), **summary}
    write_document(spark, path, summary)
    flattened_rows = [
        {"method": method, "profession": profession, **metrics}
        for method, profession_metrics in summary.items()
        for profession, metrics in profession_metrics.items()
    ]
    metric_exprs = (
        f"double({split}_{metric}) AS {split}_{metric}"
        for split in _EVALUATION_SPLITS
        for metric in _METRICS
    )
    results_df = create_local_dataframe(spark, flattened_rows).selectExpr(
        "method", "profession", *metric_exprs
    )
    # There is at most one row per method and profession, so coalesce to a single file.
    write_csv(results_df.coalesce(1), f"{folder}/external_test_results")
