"""Batch and streaming scoring of districts and planner requests with fitted models."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staffgauge.functions.expressions import (
    case_when,
    let,
    literal,
    aliased_columns,
    is_in,
    record,
    map_labels,
    string_array,
)
from staffgauge.functions.numbers import finite
from staffgauge.functions.ratings import rounded_norm
from staffgauge.models.linear import LinearSplines
from staffgauge.models.networks import Network
from staffgauge.models.norm_model import NormModel
from staffgauge.models.trees import Trees
from staffgauge.operators.cleaning import clean
from staffgauge.operators.feature_sets import (
    as_matrix,
    pack_features,
    dataset_lookup_expr,
)
from staffgauge.operators.scaling import standardize


def score(
    df: DataFrame, models: Sequence[NormModel], dataset_col: str = "profession"
) -> DataFrame:
    """Replace the cleaned, unscaled ``vector`` column with ``family`` and ``prediction``.

    Each input row yields one row per model of its dataset, or one row with nulls if there is none.
    """
    return _predict(_assign_models(df, models, dataset_col), models)


def score_inputs(
    inputs_df: DataFrame, models: Sequence[NormModel], only: str | None = None
) -> DataFrame:
    """Score raw feature columns, applying the cleaning and split each model was trained with.

    If ``only`` is set, score only the districts in that split.
    """
    bounds = {model.run.name: model.bounds for model in models}
    split_expr = case_when(
        "model", {model.run.name: model.split.expression for model in models}
    )
    assigned_df = _assign_models(inputs_df, models, "profession").selectExpr(
        "*", f"{split_expr} AS split"
    )
    filtered_df = assigned_df.filter(
        f"split = {literal(only)}" if only else "model IS NOT NULL"
    )
    return _predict(
        clean(pack_features(filtered_df, bounds, "model"), bounds, "model"), models
    )


def score_requests(requests_df: DataFrame, models: Sequence[NormModel]) -> DataFrame:
    """Score requests, replacing ``features`` with ``features_given``, ``prediction`` and ``norm``.

    For duplicate feature names, the last entry is used. Missing or non-finite amounts default to 0
    before scaling.
    """
    features_by_dataset = {model.run.dataset: model.features for model in models}
    feature_names_expr = dataset_lookup_expr(
        "profession", features_by_dataset, "ARRAY<STRING>"
    )
    passthrough_cols = [
        column for column in requests_df.columns if column != "features"
    ]
    lookup_expr = "get(listed.amounts, int(array_position(listed.names, name)) - 1)"
    reversed_expr = record(
        names="reverse(features.feature)", amounts="reverse(features.amount)"
    )
    amounts_expr = let(
        "listed",
        reversed_expr,
        f"transform({feature_names_expr}, name -> {lookup_expr})",
    )
    amounts_df = requests_df.selectExpr(
        *passthrough_cols, f"transform({amounts_expr}, x -> {finite('x')}) AS given"
    )
    imputed_df = amounts_df.selectExpr(
        *passthrough_cols,
        "size(array_compact(given)) AS features_given",
        "transform(given, amount -> nvl(amount, 0D)) AS vector",
    )
    return (
        score(imputed_df, models)
        .drop("family")
        .select("*", *aliased_columns(norm=rounded_norm("prediction")))
    )


def _assign_models(
    df: DataFrame, models: Sequence[NormModel], dataset_col: str
) -> DataFrame:
    names_by_dataset = defaultdict(list)
    for model in models:
        names_by_dataset[model.run.dataset].append(model.run.name)
    model_names_expr = case_when(
        dataset_col,
        {dataset: string_array(names) for dataset, names in names_by_dataset.items()},
    )
    return df.selectExpr("*", f"explode_outer({model_names_expr}) AS model")


def _predict(assigned_df: DataFrame, models: Sequence[NormModel]) -> DataFrame:
    """Score rows assigned to tree models on the JVM, and all others in one ``mapInArrow`` pass."""
    scaled_df = standardize(
        assigned_df, {model.run.name: model.scales for model in models}, "model"
    )
    regressors = {model.run.name: model.regressor for model in models}
    tree_models = {
        name: regressors.pop(name)
        for name in list(regressors)
        if isinstance(regressors[name], Trees)
    }
    scored_dfs = [
        tree_models[name].transform(scaled_df.filter(f"model = {literal(name)}"))
        for name in tree_models
    ]
    non_tree_df = scaled_df.filter(
        f"model IS NULL OR NOT {is_in('model', tree_models)}"
    )
    schema = f"{non_tree_df.drop('vector').schema.toDDL()}, prediction DOUBLE"
    scored_dfs.append(
        non_tree_df.mapInArrow(partial(_predict_batches, regressors), schema)
    )
    family_expr = map_labels(
        "model", {model.run.name: model.run.family for model in models}
    )
    passthrough_cols = (
        column for column in assigned_df.columns if column not in ("model", "vector")
    )
    return reduce(DataFrame.union, scored_dfs).selectExpr(
        *passthrough_cols, f"{family_expr} AS family", "prediction"
    )


def _predict_batches(
    regressors: Mapping[str, LinearSplines | Network], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        model_names = batch["model"]
        predictions = np.zeros(batch.num_rows)
        for name in model_names.drop_null().unique().to_pylist():
            indices = pc.indices_nonzero(pc.equal(model_names, name))
            predictions[indices] = regressors[name].predict(
                as_matrix(batch["vector"].take(indices))
            )
        masked_predictions = pc.if_else(model_names.is_valid(), predictions, None)
        yield batch.drop_columns("vector").append_column(
            "prediction", masked_predictions
        )
