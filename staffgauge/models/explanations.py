"""Explain each district's prediction by feature group ablation.

A group's effect is the prediction minus the prediction with that group's features set to their
means. This only requires scoring rows, so it works for every model family. The effects sum to the
difference from the baseline only for additive models, such as the linear ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staffgauge.domain import FEATURE_GROUPS, DISTRICT_KEYS, group_of
from staffgauge.functions.expressions import (
    aliased_columns,
    record,
    explode_structs,
    with_columns,
)
from staffgauge.models.norm_model import NormModel
from staffgauge.models.scoring import score
from staffgauge.operators.cleaning import clean
from staffgauge.operators.feature_sets import pack_features, dataset_lookup_expr
from staffgauge.operators.ranking import top_n_per_group

# Effects that differ by no more than this are tied.
TOLERANCE = 1e-6

_ROW_KEYS = ["profession", *DISTRICT_KEYS]
_VARIANTS_SCHEMA = "ARRAY<STRUCT<variant: STRING, means: ARRAY<DOUBLE>>>"


def compute_group_effects(inputs: DataFrame, models: Sequence[NormModel]) -> DataFrame:
    """Compute each row's ``prediction``, ``baseline``, ``<group>_effect`` and ``main_driver``.

    ``inputs`` holds raw feature columns, and ``models`` has at most one model per profession. The
    baseline sets all features to their means. Groups the model does not use have a null effect. The
    main driver is the group with the largest absolute effect; ties go to the first group.
    """
    bounds = {model.run.dataset: model.bounds for model in models}
    variants = {model.run.dataset: _build_ablation_variants(model) for model in models}
    variants_df = clean(pack_features(inputs, bounds), bounds).selectExpr(
        *_ROW_KEYS,
        "vector",
        f"inline({dataset_lookup_expr('profession', variants, _VARIANTS_SCHEMA)})",
    )
    masked_vector = (
        "zip_with(means, vector, (mean, own) -> coalesce(mean, own)) AS vector"
    )
    scored = score(variants_df.selectExpr(*_ROW_KEYS, "variant", masked_vector), models)

    def prediction_expr(variant: str) -> str:
        return f"max(if(variant = '{variant}', prediction, NULL))"

    effects = {
        f"{group}_effect": f"{prediction_expr('none')} - {prediction_expr(group)}"
        for group in FEATURE_GROUPS
    }
    aggregates = aliased_columns(
        prediction=prediction_expr("none"), baseline=prediction_expr("all"), **effects
    )
    tie_threshold = (
        f"greatest({', '.join(f'abs({effect})' for effect in effects)}) - {TOLERANCE}D"
    )
    cases = (
        f"WHEN abs({group}_effect) >= {tie_threshold} THEN '{group}'"
        for group in FEATURE_GROUPS
    )
    explanations = scored.groupBy(_ROW_KEYS).agg(*aggregates)
    return with_columns(explanations, main_driver=f"CASE {' '.join(cases)} END")


def rank_feature_groups(explanations: DataFrame) -> DataFrame:
    """Rank groups per profession by mean absolute effect and count how often each is main driver."""
    groups = (
        record(feature_group=f"'{g}'", effect=f"{g}_effect") for g in FEATURE_GROUPS
    )
    effects = explanations.selectExpr(
        "profession", "main_driver", explode_structs(groups)
    )
    aggregates = aliased_columns(
        mean_absolute_effect="avg(abs(effect))",
        districts_driven="count_if(main_driver = feature_group)",
    )
    group_stats = (
        effects.filter("effect IS NOT NULL")
        .groupBy("profession", "feature_group")
        .agg(*aggregates)
    )
    order = "mean_absolute_effect DESC, feature_group"
    return top_n_per_group(group_stats, ["profession"], order, len(FEATURE_GROUPS))


def _build_ablation_variants(model: NormModel) -> list[dict]:
    """Build each variant's replacement values: the mean for ablated features, otherwise null."""
    groups = dict.fromkeys(map(group_of, model.features))
    groups_by_variant = {
        "none": (),
        "all": groups,
        **{group: [group] for group in groups},
    }
    return [
        {
            "variant": name,
            "means": [
                s.mean if group_of(f) in ablated else None
                for f, s in model.scales.items()
            ],
        }
        for name, ablated in groups_by_variant.items()
    ]
