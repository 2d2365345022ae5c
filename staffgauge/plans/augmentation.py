"""Nearest-neighbour search and training data augmentation jobs for districts."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import SEED, validate_choices
from staffgauge.operators.augment import (
    DEFAULT_METHODS,
    METHODS,
    Augmenter,
    AugmentSettings,
    jitter,
)
from staffgauge.operators.feature_sets import unpack_features
from staffgauge.operators.neighbours import NEIGHBOURS, nearest_neighbours
from staffgauge.operators.scaling import standardize
from staffgauge.plans.preparation import (
    load_cleaned_inputs,
    save_scaling,
    training_sets,
)

log = logging.getLogger(__name__)

# How far the approximate search probes across a splitting plane, as a fraction of the search radius.
APPROXIMATE_REACH = 0.5


def nearest_districts(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Find each district's exact ``k`` nearest neighbours using cleaned, unscaled features."""
    return nearest_neighbours(load_cleaned_inputs(spark, data_dir)[0], k)


def nearest_districts_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    reach: float = APPROXIMATE_REACH,
    seed: int = SEED,
) -> DataFrame:
    """Find approximate nearest neighbours by probing fewer cells. Reported distances are exact."""
    return nearest_neighbours(
        load_cleaned_inputs(spark, data_dir)[0], k, reach=reach, seed=seed
    )


def augment_noise(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate as many noisy copies of randomly sampled districts as there are districts."""
    augmenter = _build_augmenter(spark, data_dir, seed)
    return unpack_features(augmenter.noise(augmenter.sizes), augmenter.features)


def augment_smote(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate half as many rows as districts by interpolating between nearest neighbours."""
    augmenter = _build_augmenter(spark, data_dir, seed)
    return unpack_features(
        augmenter.smote(_halve_sizes(augmenter.sizes)), augmenter.features
    )


def augment_mixup(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate half as many rows as districts by interpolating between random district pairs."""
    augmenter = _build_augmenter(spark, data_dir, seed)
    return unpack_features(
        augmenter.mixup(_halve_sizes(augmenter.sizes)), augmenter.features
    )


def augment_jitter(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate one copy of every district with each feature perturbed by a few percent."""
    cleaned, features = load_cleaned_inputs(spark, data_dir)
    return unpack_features(jitter(cleaned, AugmentSettings(seed=seed)), features)


def augmented_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    methods: Sequence[str] = DEFAULT_METHODS,
    factor: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Build augmented training sets, with scaling fitted on both real and synthetic training rows."""
    validate_choices("augmentation method", methods, METHODS)
    datasets = training_sets(spark, data_dir, seed=seed).augmented(methods, factor)
    scaling = datasets.fit_scaling()
    save_scaling(spark, output_dir, scaling)
    if log.isEnabledFor(logging.INFO):
        sizes = (
            datasets.rows.filter("split = 'train'")
            .groupBy("profession")
            .count()
            .collect()
        )
        log.info(
            "Train rows grew from %d to %s", datasets.split.sizes["train"], dict(sizes)
        )
    id_columns = (
        "profession",
        "origin",
        "sample_id",
        "split",
        "parent_ilce_kod",
        "partner_ilce_kod",
    )
    samples = datasets.rows.select(*id_columns, "headcount", "vector")
    return unpack_features(standardize(samples, scaling), datasets.features)


def _halve_sizes(sizes: Mapping[str, int]) -> dict[str, int]:
    return {profession: size // 2 for profession, size in sizes.items()}


def _build_augmenter(spark: SparkSession, data_dir: str, seed: int) -> Augmenter:
    return Augmenter(*load_cleaned_inputs(spark, data_dir), AugmentSettings(seed=seed))
