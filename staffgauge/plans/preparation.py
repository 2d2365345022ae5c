"""Data preparation job: impute, clip, split and standardize features for model training."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import (
    ALL_PROFESSIONS,
    FEATURES,
    HELD_OUT_PROVINCES,
    DISTRICT_KEYS,
    SEED,
    select_features,
)
from staffgauge.functions.expressions import aliased_columns, with_columns
from staffgauge.operators import splits
from staffgauge.operators.cleaning import (
    clean,
    estimate_quantiles,
    fit_cleaning,
    summarize_features,
)
from staffgauge.operators.feature_sets import (
    FeatureSets,
    feature_columns,
    pack_features,
    unpack_features,
)
from staffgauge.operators.features import (
    get_available_features,
    build_inputs_from_raw,
    staff_by_profession,
)
from staffgauge.operators.joins import create_lookup_table
from staffgauge.operators.scaling import (
    SCALE_AGGREGATES,
    Scaling,
    fit_scaling,
    serialize_scaling,
    standardize,
)
from staffgauge.operators.training_sets import TrainingSets, clean_and_split
from staffgauge.session import run_concurrently
from staffgauge.sources.tables import ALL_SOURCES, read_sources, read_table
from staffgauge.storage import materialize, resolve_output_folder, write_document

log = logging.getLogger(__name__)


def materialize_model_inputs(
    spark: SparkSession,
    data_dir: str,
    wanted: FeatureSets | None = None,
    also: Sequence[str] = (),
) -> tuple[DataFrame, FeatureSets]:
    """Return model inputs, materialized for reuse, and the available subset of ``wanted``."""
    wanted = wanted or select_features()
    needs_production = any(
        "production" in feature for feature in feature_columns(wanted)
    )
    sources = [name for name in ALL_SOURCES if name != "production" or needs_production]
    inputs_df = build_inputs_from_raw(
        read_sources(spark, data_dir, sources), list(wanted), also
    )
    return materialize_feature_vectors(inputs_df, wanted)


def materialize_feature_vectors(
    inputs_df: DataFrame, wanted: FeatureSets
) -> tuple[DataFrame, FeatureSets]:
    """Materialize available ``wanted`` features as ``vector``; return the rows and feature sets."""
    features = get_available_features(inputs_df, wanted)
    return materialize(pack_features(inputs_df, features).drop(*FEATURES)), features


def training_sets(
    spark: SparkSession,
    data_dir: str,
    professions: Sequence[str] = ALL_PROFESSIONS,
    seed: int = SEED,
    strict: bool = False,
) -> TrainingSets:
    """Build the standard training sets for the given professions from the raw tables."""
    inputs_df, features = materialize_model_inputs(
        spark, data_dir, select_features(professions, strict)
    )
    return clean_and_split(inputs_df, features, seed, strict=strict)


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with the exact median for each profession."""
    inputs_df, features = materialize_model_inputs(spark, data_dir)
    medians = fit_cleaning(inputs_df, features, clips=lambda feature: False)
    with_null_count_df = with_columns(
        inputs_df, filled_count="size(filter(vector, value -> value IS NULL))"
    )
    return unpack_features(clean(with_null_count_df, medians), features)


def load_cleaned_inputs(
    spark: SparkSession, data_dir: str, also: Sequence[str] = ()
) -> tuple[DataFrame, FeatureSets]:
    """Return cleaned model inputs with a ``vector`` column, and each profession's feature names."""
    inputs_df, features = materialize_model_inputs(spark, data_dir, also=also)
    return clean(inputs_df, fit_cleaning(inputs_df, features)), features


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values, then clip ratios and workloads to limit the influence of outliers."""
    return unpack_features(*load_cleaned_inputs(spark, data_dir))


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    provinces: Sequence[str] = HELD_OUT_PROVINCES,
) -> DataFrame:
    """Scale cleaned features by the districts outside ``provinces``, and save ``scaling.json``."""
    cleaned_df, features = load_cleaned_inputs(spark, data_dir, also=["il_adi"])
    flagged_df = with_columns(cleaned_df, held_out=splits.is_held_out(provinces)).drop(
        "il_adi"
    )
    scaling = fit_scaling(flagged_df.filter("NOT held_out"), features)
    save_scaling(spark, output_dir, scaling)
    return unpack_features(standardize(flagged_df, scaling), features)


def save_scaling(spark: SparkSession, output_dir: str | None, scaling: Scaling) -> None:
    """Keep feature order, means and deviations as ``scaling.json``, to apply to other rows."""
    folder = resolve_output_folder(spark, output_dir, "scaling")
    write_document(spark, f"{folder}/scaling.json", serialize_scaling(scaling))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's null count, median, clip bounds, and mean and stddev after cleaning."""
    inputs_df, features = materialize_model_inputs(spark, data_dir)
    cleaning_params = fit_cleaning(inputs_df, features)
    counts_df = summarize_features(
        inputs_df, features, districts="count(*)", missing="count_if(value IS NULL)"
    )
    moments_df = summarize_features(
        clean(inputs_df, cleaning_params),
        features,
        **{f"clean_{name}": aggregate for name, aggregate in SCALE_AGGREGATES.items()},
    )
    bounds = [
        {
            "profession": name,
            "feature": f,
            "fill_value": fill,
            "clip_low": low,
            "clip_high": high,
        }
        for name, feature_params in cleaning_params.items()
        for f, (fill, low, high) in feature_params.items()
    ]
    join_keys = ["profession", "feature"]
    return counts_df.join(create_lookup_table(spark, bounds), join_keys).join(
        moments_df, join_keys
    )


def feature_quantiles_approx(
    spark: SparkSession, data_dir: str, slack: float = 0.001
) -> DataFrame:
    """Approximate the 1st, 50th and 99th percentiles of every raw feature.

    This takes fewer passes than exact quantiles. The relative rank error is less than ``slack``.
    """
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return estimate_quantiles(
        *materialize_model_inputs(spark, data_dir), probabilities, slack
    )


def split_train_validation_test(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign 20% of districts to test, 10% of the remainder to validation and the rest to train."""
    districts = read_table(spark, data_dir, "staff").select(DISTRICT_KEYS)
    return splits.fit_split(districts, splits.STANDARD_FRACTIONS, seed).assign(
        districts
    )


def split_nested_holdout(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Hold out a random 20% of districts as the external set, then split the rest."""
    districts = read_table(spark, data_dir, "staff").select(DISTRICT_KEYS)
    return splits.fit_split(districts, splits.NESTED_FRACTIONS, seed).assign(districts)


def split_by_province(
    spark: SparkSession,
    data_dir: str,
    provinces: Sequence[str] = HELD_OUT_PROVINCES,
    seed: int = SEED,
) -> DataFrame:
    """Hold out entire provinces as the external set, then split the remaining districts."""
    districts = read_table(spark, data_dir, "staff").select(*DISTRICT_KEYS, "il_adi")
    split = fit_province_split(districts, provinces, seed)
    return split.assign(with_columns(districts, held_out=splits.is_held_out(provinces)))


def fit_province_split(
    districts: DataFrame, provinces: Sequence[str], seed: int
) -> splits.Split:
    """Fit the split, log its sizes and warn about provinces that match no district."""
    holdout_counts_df = (
        districts.filter(splits.is_held_out(provinces)).groupBy("il_adi").count()
    )
    split, holdout_counts = run_concurrently(
        districts.sparkSession,
        [
            partial(
                splits.fit_split, districts, splits.HOLDOUT_FRACTIONS, seed, provinces
            ),
            lambda: dict(holdout_counts_df.collect()),
        ],
    )
    if unmatched := [name for name in provinces if name not in holdout_counts]:
        log.warning("No district lies in the held-out provinces %s", unmatched)
    log.info(
        "Districts per split: %s",
        {"external": sum(holdout_counts.values()), **split.sizes},
    )
    return split


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staffed and unstaffed district counts and expected split sizes per profession."""
    count_columns = aliased_columns(
        districts="count(*)",
        staffed="count_if(headcount > 0)",
        unstaffed="count_if(nvl(headcount, 0) = 0)",
        missing="count_if(headcount IS NULL)",
    )
    staff_df = staff_by_profession(read_table(spark, data_dir, "staff"))
    size_exprs = splits.split_size_exprs("districts")
    row_counts = {
        f"{split}_rows": size_exprs[split] for split in ("train", "validation", "test")
    }
    return (
        staff_df.groupBy("profession")
        .agg(*count_columns)
        .select("*", *aliased_columns(**row_counts))
    )


def prepare_training_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    professions: Sequence[str] = ALL_PROFESSIONS,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Cleaned and split districts, standardized by the train rows; saves ``scaling.json``.

    If ``strict``, cleaning is fitted to the train rows too, and the features that give the
    headcount away are left out.
    """
    datasets = training_sets(spark, data_dir, professions, seed, strict)
    scaling = datasets.fit_scaling()
    save_scaling(spark, output_dir, scaling)
    df = datasets.rows.select(
        "profession", *DISTRICT_KEYS, "split", "headcount", "vector"
    )
    return unpack_features(standardize(df, scaling), datasets.features)
