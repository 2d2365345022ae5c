"""Tests for norm explanations and district rescoring after deliveries. Deliveries are synthetic."""

import numpy as np
import pandas as pd
import pytest

from staffgauge.domain import FEATURE_GROUPS, PROFESSIONS, YEARS
from staffgauge.models import norm_model
from staffgauge.models.fitting import TrainSettings
from staffgauge.plans import intake, release, training, updates
from staffgauge.plans.features_sql import MODEL_INPUTS
from staffgauge.plans.preparation_sql import CLEAN_FEATURES
from staffgauge.sources.deliveries import select_accepted_records
from tests.support import (
    assert_same_rows,
    duck,
    make_raw_table,
    read_sample_table,
    tuples,
    write_tables,
)
from tests.test_intake import delivered

ROW_KEYS = ["profession", "il_kod", "ilce_kod"]


@pytest.fixture(scope="module")
def saved(spark, tiny_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    _, models = training.fit_linear_norms(spark, tiny_dir, model_dir)
    fast_settings = TrainSettings(rounds=2)
    models += training.fit_and_save(
        spark, tiny_dir, model_dir, ["forest", "mlp"], fast_settings
    )
    return model_dir, {model.run: model for model in models}


@pytest.fixture(autouse=True)
def nothing_is_fitted_again(saved, monkeypatch):
    for family, trainer in norm_model.FAMILIES.items():
        monkeypatch.setitem(norm_model.FAMILIES, family, trainer._replace(fit=None))


def predict(model, rows):
    means, stds = np.array(list(model.scales.values())).T
    scaled = (rows[model.features].to_numpy() - means) / np.where(stds, stds, 1)
    return model.regressor.predict(scaled)


@pytest.mark.parametrize("family", ["ridge", "mlp"])
def test_feature_group_effects_match_mean_ablation(
    spark, tiny_dir, saved, tmp_path, family
):
    explanations = release.explain_norms(
        spark, tiny_dir, str(tmp_path), saved[0], family
    ).toPandas()
    ranking = pd.concat(map(pd.read_csv, tmp_path.glob("group_ranking/*.csv")))
    assert len(explanations) == len(pd.read_parquet(tmp_path / "explained")) == 300
    for profession, rows in (
        duck(tiny_dir, CLEAN_FEATURES).to_pandas().groupby("profession")
    ):
        model, actual, effects = (
            saved[1][profession, family],
            rows[ROW_KEYS].merge(explanations),
            {},
        )
        for group in FEATURE_GROUPS:
            prefixes = ("area", "central_flag") if group == "geography" else group
            if means := {
                f: s.mean for f, s in model.scales.items() if f.startswith(prefixes)
            }:
                effects[group] = predict(model, rows) - predict(
                    model, rows.assign(**means)
                )
            expected = effects.get(group, np.nan)
            np.testing.assert_allclose(actual[f"{group}_effect"], expected, atol=1e-9)
        abs_effects = pd.DataFrame(effects).abs()
        assert list(actual["main_driver"]) == list(abs_effects.idxmax(axis=1))
        ranked_groups = ranking[ranking["profession"] == profession].sort_values(
            "rank_no"
        )["feature_group"]
        assert list(ranked_groups) == list(
            abs_effects.mean().sort_values(ascending=False).index
        )
        is_additive = np.allclose(
            actual["baseline"] + sum(effects.values()), actual["prediction"]
        )
        assert is_additive == (family == "ridge")


def test_explanations_support_tree_models(spark, tiny_dir, saved):
    explanations = release.explain_norms(
        spark, tiny_dir, None, saved[0], "forest"
    ).toPandas()
    assert list(explanations.groupby("profession")["baseline"].nunique()) == [1, 1, 1]
    assert (
        explanations["main_driver"].count() == 300
        and explanations["main_driver"].nunique() > 1
    )


def apply_deliveries_sequentially(spark, data_dir):
    """Apply deliveries in order to Python lists; return the raw tables and merged staff records."""
    farmland = read_sample_table(data_dir, "farmland").to_pylist()
    deliveries_df = intake.load_topic_deliveries(spark, "farmland", data_dir, None)
    records = (
        select_accepted_records(deliveries_df, "farmland", "received_at", "header")
        .toArrow()
        .to_pylist()
    )
    for _, delivery_id in sorted(
        {(row["received_at"], row["delivery_id"]) for row in records}
    ):
        delivery_rows = [row for row in records if row["delivery_id"] == delivery_id]
        districts = {(row["il_kod"], row["ilce_kod"]) for row in delivery_rows}
        year_columns = {f"y{year}" for year in YEARS} & set(delivery_rows[0]["header"])
        for row in farmland:
            if (row["il_kod"], row["ilce_kod"]) in districts:
                row.update(dict.fromkeys(year_columns))
        farmland += delivery_rows
    population = read_sample_table(data_dir, "population").to_pylist()
    population += (
        intake.read_population_workbooks(spark, data_dir).toArrow().to_pylist()
    )
    staff = {}
    merged_staff = intake.merge_staff_deliveries(spark, data_dir).toArrow()
    for row in merged_staff.to_pylist():
        columns = PROFESSIONS[row["profession"]].staff_columns.items()
        raw_values = {column: str(row[measure]) for measure, column in columns}
        staff.setdefault((row["il_kod"], row["ilce_kod"]), row).update(raw_values)
    tables = {"farmland": farmland, "population": population, "staff": staff.values()}
    return {
        name: make_raw_table(name, rows) for name, rows in tables.items()
    }, merged_staff


def test_rescoring_matches_applying_deliveries_sequentially(
    spark, tiny_dir, saved, tmp_path
):
    output_dir = tmp_path / "out"
    rescored = updates.rescore_after_deliveries(
        spark, tiny_dir, str(output_dir), saved[0]
    ).toPandas()
    tables, merged_staff = apply_deliveries_sequentially(spark, tiny_dir)
    assert (
        len(rescored)
        == len(rescored.merge(merged_staff.to_pandas()[ROW_KEYS]))
        == len(merged_staff)
        > 300
    )
    updated_dir = write_tables(tmp_path / "updated", tiny_dir, **tables)
    for folder, norm_column in ((tiny_dir, "previous_norm"), (updated_dir, "norm")):
        inputs = duck(folder, MODEL_INPUTS).to_pandas().merge(rescored[ROW_KEYS])
        for profession, rows in inputs.groupby("profession"):
            model = saved[1][profession, "ridge"]
            actual = rows[ROW_KEYS].merge(rescored)
            bounds = model.bounds.items()
            cleaned = {
                f: rows[f].fillna(fill).clip(low, high)
                for f, (fill, low, high) in bounds
            }
            expected = rows.assign(prediction=predict(model, pd.DataFrame(cleaned)))
            assert list(actual[norm_column]) == list(
                expected["prediction"].round().clip(lower=1)
            )
            if folder == updated_dir:
                columns = ["headcount", "population", "farmland_2024", "prediction"]
                np.testing.assert_allclose(
                    actual[columns], expected[columns], atol=1e-9
                )
    assert (
        rescored["previous_norm"].count() == rescored["previous_status"].count() == 300
    )
    changed = rescored.query("norm != previous_norm or status != previous_status")
    assert (
        0 < len(pd.read_parquet(output_dir / "changed")) == len(changed) < len(rescored)
    )


def test_rescoring_is_idempotent_and_independent_of_batching(
    spark, tiny_dir, saved, tmp_path
):
    district = "{il_kod},{ilce_kod}".format(
        **read_sample_table(tiny_dir, "staff").to_pylist()[0]
    )
    files = [
        (3, "farmland", f"il_kod,ilce_kod,y2023,y2024\n{district},1,999\n", 1),
        (
            1,
            "farmland",
            f"il_kod,ilce_kod,y2024\n{district},5\n{district},7\nx,1,1\n",
            2,
        ),
        (2, "farmland", f"il_kod,ilce_kod,y2023\n{district},\n", 2),
        (4, "population", "not a workbook", 1),
    ]

    def rescore(output_name, *deliveries):
        folder = delivered(
            tmp_path / f"{output_name}{len(deliveries)}", *deliveries, like=tiny_dir
        )
        return updates.rescore_after_deliveries(
            spark, folder, str(tmp_path / output_name), saved[0]
        )

    single_batch_df = rescore("once", *files)
    rescore("batches", *files[1:3])
    assert_same_rows(rescore("batches", *files[:2], files[3]), single_batch_df)
    district_filter = f"concat_ws(',', il_kod, ilce_kod) = '{district}'"
    assert (
        tuples(single_batch_df.where(district_filter).select("farmland_2024"))
        == [(12,)] * 3
    )
    changed_df = single_batch_df.where(
        "norm != previous_norm OR status != previous_status"
    )
    assert changed_df.where(f"NOT {district_filter}").isEmpty()
    reasons = pd.concat(map(pd.read_parquet, tmp_path.glob("once/quarantine/*")))[
        "reason"
    ]
    assert sorted(reasons) == ["no valid key", "unreadable file"]
