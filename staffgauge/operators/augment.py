"""Training data augmentation using Gaussian noise, SMOTE, mixup and jitter.

See Chawla et al. (2002) for SMOTE and Zhang et al. (2018) for mixup.
Districts are sampled by joining random row numbers to the numbered rows, which distributes the work
evenly across the cluster. Random values are deterministic per key, so task retries are idempotent.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from staffgauge.domain import SEED, validate_choices
from staffgauge.functions import draws
from staffgauge.functions.expressions import case_when, string_array, with_columns
from staffgauge.functions.numbers import NULL_DOUBLE
from staffgauge.operators.feature_sets import (
    FeatureSets,
    dataset_lookup_expr,
    feature_stats_expr,
)
from staffgauge.operators.neighbours import NEIGHBOURS, nearest_neighbours
from staffgauge.operators.ranking import add_row_numbers
from staffgauge.operators.scaling import fit_scaling
from staffgauge.session import run_concurrently

METHODS = ("noise", "smote", "mixup", "jitter")
DEFAULT_METHODS = METHODS[:3]

# Added to every standard deviation so that constant features still get a small amount of noise.
_DEVIATION_FLOOR = 1e-8

# Indices of the per-sample random draws. Per-element draws use the non-negative indices.
_PARENT, _PARTNER, _WEIGHT = -1, -2, -3

_VALUES_EXPR = "array_prepend(vector, headcount)"

# A method's samples and the SQL expression that computes their values from the source districts.
_Draw = tuple[DataFrame, str]


@dataclass(frozen=True)
class AugmentSettings:
    """Hyperparameters for the augmentation methods."""

    feature_noise: float = 0.1
    headcount_noise: float = 0.05
    neighbours: int = NEIGHBOURS
    step_range: tuple[float, float] = (0.1, 0.9)
    blend_shape: float = 0.4
    jitter: float = 0.05
    lowest_headcount: float = 0.1
    seed: int = SEED


def rows_per_method(num_districts: int, methods: Sequence[str], factor: float) -> int:
    """Return the row count per sampling method. Jitter counts as a method but copies every row."""
    return math.floor(num_districts * factor / len(methods))


class Augmenter:
    """Generates synthetic rows from cleaned districts, separately for each profession.

    Each sampling method takes a row count per profession and returns rows with
    ``sample_no``, the source district codes, ``headcount`` and ``vector``.
    """

    def __init__(
        self, parents: DataFrame, features: FeatureSets, settings: AugmentSettings
    ):
        self.features = features
        self._settings = settings
        districts_df = parents.selectExpr(
            "profession", "ilce_kod", "headcount", "vector"
        )
        self._numbered, self.sizes = add_row_numbers(
            districts_df, ["ilce_kod"], within="profession"
        )

    def noise(self, counts: Mapping[str, int]) -> DataFrame:
        """Sample districts and add Gaussian noise scaled by each column's standard deviation."""
        return self._drawn_rows(["noise"], counts).drop(
            "origin", "partner_ilce_kod", "weight"
        )

    def smote(self, counts: Mapping[str, int]) -> DataFrame:
        """Sample districts and interpolate between each and one of its nearest neighbours."""
        return self._drawn_rows(["smote"], counts).drop("origin")

    def mixup(self, counts: Mapping[str, int]) -> DataFrame:
        """Blend random pairs of distinct districts, usually weighted heavily towards one."""
        return self._drawn_rows(["mixup"], counts).drop("origin")

    def synthesize(
        self, methods: Sequence[str], counts: Mapping[str, int]
    ) -> DataFrame:
        """Union the rows generated by each method, with the method name in ``origin``."""
        validate_choices("augmentation method", methods, METHODS)
        sampling_methods = [method for method in DEFAULT_METHODS if method in methods]
        dfs = (
            [self._drawn_rows(sampling_methods, counts).drop("weight")]
            if sampling_methods
            else []
        )
        if "jitter" in methods:
            lineage = {"row_no": "sample_no", "ilce_kod": "parent_ilce_kod"}
            jittered_df = jitter(self._numbered, self._settings).withColumnsRenamed(
                lineage
            )
            dfs.append(with_columns(jittered_df, origin="'jitter'"))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def _drawn_rows(
        self, methods: Sequence[str], counts: Mapping[str, int]
    ) -> DataFrame:
        """Sample row numbers per method, then build the synthetic rows using shared joins."""
        samplers = {
            "noise": self._draw_noise,
            "smote": self._draw_smote,
            "mixup": self._draw_mixup,
        }
        jobs = (partial(samplers[method], counts) for method in methods)
        sample_dfs, exprs = zip(*run_concurrently(self._numbered.sparkSession, jobs))
        df = self._fetch(reduce(DataFrame.unionByName, sample_dfs), "parent")
        if any("partner" in expr for expr in exprs):
            df = self._fetch(df, "partner")
        else:
            df = with_columns(df, partner="parent")
        return with_columns(
            df, cells=case_when("origin", dict(zip(methods, exprs)))
        ).selectExpr(
            "profession",
            "sample_no",
            "parent.ilce_kod AS parent_ilce_kod",
            "nullif(partner.ilce_kod, parent.ilce_kod) AS partner_ilce_kod",
            "weight",
            f"greatest(cells[0], {self._settings.lowest_headcount}D) AS headcount",
            "slice(cells, 2, size(cells)) AS vector",
            "origin",
        )

    def _draw_noise(self, counts: Mapping[str, int]) -> _Draw:
        settings = self._settings
        value_columns = {
            name: ["headcount", *columns] for name, columns in self.features.items()
        }
        districts_df = self._numbered.selectExpr(
            "profession", f"{_VALUES_EXPR} AS vector"
        )
        scales = feature_stats_expr(
            "profession", fit_scaling(districts_df, value_columns), "deviation"
        )
        noise_level = (
            f"if(place = 0, {settings.headcount_noise}D, {settings.feature_noise}D)"
        )
        stddev = f"{noise_level} * (own.deviation + {_DEVIATION_FLOOR}D)"
        noise = f"transform({scales}, (own, place) -> {stddev} * {draws.normal('ticket', 'place')})"
        samples_df = self._samples(counts, "noise")
        self_paired_df = with_columns(
            samples_df, partner_no="parent_no", weight=NULL_DOUBLE
        )
        return (
            self_paired_df,
            f"zip_with(parent.cells, {noise}, (value, noise) -> value + noise)",
        )

    def _draw_smote(self, counts: Mapping[str, int]) -> _Draw:
        k = self._settings.neighbours
        parent_keys = ["profession", "parent_no"]
        samples_df = with_columns(
            self._samples(self._where_pairs_exist(counts), "smote"),
            neighbour_rank=f"int({draws.position('ticket', _PARTNER, f'least({k}, size - 1)')})",
            weight=draws.between("ticket", _WEIGHT, *self._settings.step_range),
        )
        # Row numbers are ordered by district code, so both give the same tie-breaking.
        points_df = self._numbered.selectExpr(
            "profession", "row_no AS ilce_kod", "vector"
        )
        query_df = samples_df.selectExpr("profession", "parent_no AS ilce_kod")
        neighbours_df = nearest_neighbours(
            points_df, k, asking=query_df, seed=self._settings.seed
        )
        renames = {"ilce_kod": "parent_no", "neighbour_ilce_kod": "partner_no"}
        pairs_df = samples_df.join(
            neighbours_df.withColumnsRenamed(renames), [*parent_keys, "neighbour_rank"]
        )
        return pairs_df.drop("neighbour_rank", "distance"), _blend_expr(
            "own + weight * (other - own)"
        )

    def _draw_mixup(self, counts: Mapping[str, int]) -> _Draw:
        offset = draws.position("ticket", _PARTNER, "size - 1")
        pairs_df = with_columns(
            self._samples(self._where_pairs_exist(counts), "mixup"),
            partner_no=f"1 + (parent_no - 1 + {offset}) % size",
            weight=draws.symmetric_beta("ticket", _WEIGHT, self._settings.blend_shape),
        )
        return pairs_df, _blend_expr("weight * own + (1 - weight) * other")

    def _where_pairs_exist(self, counts: Mapping[str, int]) -> dict[str, int]:
        return {name: count for name, count in counts.items() if self.sizes[name] > 1}

    def _per_profession(self, counts: Mapping[str, int]) -> str:
        return dataset_lookup_expr("profession", counts, "BIGINT")

    def _samples(self, counts: Mapping[str, int], method: str) -> DataFrame:
        """Generate one row per sample with its random key (``ticket``) and parent row number."""
        ids_df = self._numbered.sparkSession.range(
            1, max(counts.values(), default=0) + 1
        )
        samples_df = ids_df.selectExpr(
            f"explode({string_array(self.features)}) AS profession", "id AS sample_no"
        ).filter(f"sample_no <= {self._per_profession(counts)}")
        random_key = draws.ticket(
            self._settings.seed, method, "profession", "sample_no"
        )
        keyed_df = with_columns(
            samples_df, ticket=random_key, size=self._per_profession(self.sizes)
        )
        parent_no = draws.position("ticket", _PARENT, "size")
        return with_columns(keyed_df, origin=f"'{method}'", parent_no=parent_no)

    def _fetch(self, samples_df: DataFrame, role: str) -> DataFrame:
        """Join each sample to its parent or partner district (``role``) by row number."""
        district_expr = f"struct(ilce_kod, {_VALUES_EXPR} AS cells) AS {role}"
        districts_df = self._numbered.selectExpr(
            "profession", f"row_no AS {role}_no", district_expr
        )
        return samples_df.join(districts_df, ["profession", f"{role}_no"])


def _blend_expr(element_expr: str) -> str:
    return f"zip_with(parent.cells, partner.cells, (own, other) -> {element_expr})"


def jitter(df: DataFrame, settings: AugmentSettings = AugmentSettings()) -> DataFrame:
    """Multiply each feature value by an independent random factor near 1, without a shuffle."""
    random_key = draws.ticket(settings.seed, "jitter", "profession", "ilce_kod")
    factor = draws.between("own", "place", 1 - settings.jitter, 1 + settings.jitter)
    factors = (
        f"transform(array_repeat({random_key}, size(vector)), (own, place) -> {factor})"
    )
    return with_columns(
        df, vector=f"zip_with(vector, {factors}, (value, by) -> value * by)"
    )


def augment_training_rows(
    df: DataFrame,
    features: FeatureSets,
    methods: Sequence[str] = DEFAULT_METHODS,
    factor: float = 1.0,
    settings: AugmentSettings = AugmentSettings(),
) -> DataFrame:
    """Add about ``factor`` synthetic rows per training row, sampling only from the train split.

    ``origin`` holds the method name or ``original``; ``sample_id`` identifies a row within it.
    """
    validate_choices("augmentation method", methods, METHODS)
    if not methods or factor < 0:
        raise ValueError(
            "Augmentation needs at least one method and a factor of at least 0"
        )
    augmenter = Augmenter(df.filter("split = 'train'"), features, settings)
    counts = {
        name: rows_per_method(n, methods, factor) for name, n in augmenter.sizes.items()
    }
    return with_synthetic_rows(df, augmenter.synthesize(methods, counts))


def with_synthetic_rows(df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Assign the synthetic rows to the train split and union them with the already split data."""
    original_df = with_columns(
        df,
        origin="'original'",
        sample_id="ilce_kod",
        parent_ilce_kod="bigint(NULL)",
        partner_ilce_kod="bigint(NULL)",
    )
    synthetic_train_df = with_columns(
        synthetic_df.withColumnRenamed("sample_no", "sample_id"), split="'train'"
    )
    return original_df.unionByName(synthetic_train_df, allowMissingColumns=True)
