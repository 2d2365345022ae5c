"""Prepare model inputs for training and keep the fitted preprocessing parameters."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from staffgauge.domain import SEED
from staffgauge.operators.augment import AugmentSettings, augment_training_rows
from staffgauge.operators.cleaning import CleaningBounds, clean, fit_cleaning
from staffgauge.operators.feature_sets import FeatureSets
from staffgauge.operators.scaling import Scaling, fit_scaling
from staffgauge.operators.splits import (
    STANDARD_FRACTIONS,
    SplitFractions,
    Split,
    fit_split,
)
from staffgauge.session import run_concurrently
from staffgauge.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSets:
    """Cleaned, unscaled rows with a ``split`` column, plus the fitted cleaning bounds and split.

    The ``by`` column identifies each row's data set, and ``cleaning`` lists that set's features.
    """

    rows: DataFrame
    cleaning: CleaningBounds
    split: Split
    by: str = "profession"

    @property
    def features(self) -> FeatureSets:
        """The ordered features of each data set."""
        return {name: list(bounds) for name, bounds in self.cleaning.items()}

    def fit_scaling(self) -> Scaling:
        """Compute feature means and standard deviations from the training rows only."""
        return fit_scaling(self.rows.filter("split = 'train'"), self.features, self.by)

    def augmented(self, methods: Sequence[str], factor: float) -> "TrainingSets":
        """Return a copy with synthetic training rows, materialized because it is read repeatedly."""
        settings = AugmentSettings(seed=self.split.seed)
        augmented_rows = augment_training_rows(
            self.rows, self.features, methods, factor, settings
        )
        return replace(self, rows=materialize(augmented_rows))


def clean_and_split(
    inputs: DataFrame,
    features: FeatureSets,
    seed: int = SEED,
    fractions: SplitFractions = STANDARD_FRACTIONS,
    strict: bool = False,
) -> TrainingSets:
    """Clean materialized model inputs and apply the same district split to every profession.

    Medians and clip bounds are fitted on all districts, or only on training rows if ``strict``.
    """
    districts = inputs.filter(f"profession = '{next(iter(features))}'")
    split_job = partial(fit_split, districts, fractions, seed)
    if strict:
        split = split_job()
        cleaning = fit_cleaning(
            inputs.filter(f"{split.expression} = 'train'"), features
        )
    else:
        jobs = [split_job, partial(fit_cleaning, inputs, features)]
        split, cleaning = run_concurrently(inputs.sparkSession, jobs)
    log.info("Districts per split: %s", split.sizes)
    return TrainingSets(split.assign(clean(inputs, cleaning)), cleaning, split)
