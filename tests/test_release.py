"""Tests for using saved models to evaluate, publish tables and score imported districts."""

import numpy as np
import pandas as pd
import pytest

from staffgauge.domain import PROFESSIONS
from staffgauge.models import norm_model
from staffgauge.plans import end_to_end, release, reports, results, training
from staffgauge.plans.preparation_sql import CLEAN_FEATURES
from tests.support import duck, r2, read_json


@pytest.fixture(scope="module")
def grid(spark, data_dir, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("models")
    return (
        model_dir,
        training.train_model_grid(spark, data_dir, str(model_dir)).toPandas(),
    )


@pytest.fixture(autouse=True)
def nothing_is_fitted_again(grid, monkeypatch):
    for family, trainer in norm_model.FAMILIES.items():
        monkeypatch.setitem(norm_model.FAMILIES, family, trainer._replace(fit=None))


def test_best_grid_models_are_published(spark, data_dir, grid, tmp_path, caplog):
    model_dir, runs = grid
    predictions = release.publish_best_models(
        spark, data_dir, str(tmp_path), str(model_dir)
    ).toPandas()
    published = (
        reports.load_analysis_table(spark, str(tmp_path))
        .toPandas()
        .set_index("ilce_kod")
    )
    for best_run in runs[runs["is_best"]].itertuples():
        group = predictions[predictions["profession"] == best_run.profession].set_index(
            "ilce_kod"
        )
        test_rows = group[group["split"] == "test"]
        assert (
            list(zip(group["model_name"], group["candidates"]))
            == [(best_run.family, 3)] * 1000
        )
        test_r2 = r2(test_rows["headcount"], test_rows["prediction"])
        assert [test_r2, *set(group["test_r2"])] == pytest.approx(
            [best_run.test_r2] * 2, abs=1e-9
        )
        assert (
            published[f"{best_run.profession}_gap"][group.index] == group["gap"]
        ).all()

    results_dir = str(tmp_path / "results")
    assert (
        results.collect_run_results(
            spark, "", folder=results_dir, models=["splines"]
        ).count()
        == 3
    )
    assert "gida_forest_test_results.json" in caplog.text


def test_single_family_is_published_from_saved_models(spark, data_dir, grid):
    table = end_to_end.learned_analysis_tables(
        spark, data_dir, model_dir=str(grid[0])
    ).toPandas()
    assert r2(table["gida_headcount"], table["gida_norm"]) > 0.5


def test_residuals_match_evaluated_models(spark, data_dir, grid, tmp_path):
    model_dir, runs = grid
    residuals = release.evaluation_residuals(
        spark, data_dir, str(tmp_path), str(model_dir)
    ).toPandas()
    histogram = pd.concat(map(pd.read_csv, tmp_path.glob("residual_histogram/*.csv")))
    assert len(residuals) == len(pd.read_parquet(tmp_path / "test_districts")) == 600
    for run in runs[runs["family"] == "splines"].itertuples():
        group = residuals[residuals["profession"] == run.profession]
        assert group["residual"].abs().mean() == pytest.approx(run.test_mae)
        bins = histogram[histogram["profession"] == run.profession].sort_values(
            "bin_no"
        )
        counts = np.histogram(group["residual"], 30)[0].tolist()
        assert (
            np.bincount(group["bin_no"])[1:].tolist()
            == bins["estimates"].tolist()
            == counts
        )
        assert bins["balanced_share"].iloc[0] == pytest.approx(
            (group["status"] == "dengede").mean()
        )


def test_imported_districts_are_cleaned_independently_and_use_saved_scaling(
    spark, tiny_dir, grid, tmp_path
):
    predictions = release.score_imported_districts(
        spark, tiny_dir, str(tmp_path), str(grid[0])
    ).toPandas()
    cleaned = duck(str(tmp_path / "tables"), CLEAN_FEATURES).to_pandas()
    joined = cleaned.merge(
        predictions, on=["profession", "ilce_kod", "headcount"], validate="1:1"
    )
    assert len(joined) == len(predictions) == len(cleaned) > 0
    summary = read_json(tmp_path, "imported_results.json")
    for model in training.load_models(
        spark, str(grid[0]), list(PROFESSIONS), ["ridge"]
    ):
        group = joined[joined["profession"] == model.run.dataset]
        mean, stddev = np.array(
            [(s.mean, s.deviation or 1) for s in model.scales.values()]
        ).T
        expected = model.regressor.predict(
            (group[model.features].to_numpy() - mean) / stddev
        )
        np.testing.assert_allclose(group["prediction"], expected, atol=1e-6)
        assert summary[model.run.dataset]["num_samples"] == len(group)
