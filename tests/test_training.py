"""Test the training, evaluation and study jobs on the sample tables using held-out accuracy."""

from functools import partial
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from staffgauge.domain import HELD_OUT_PROVINCES, PROFESSIONS
from staffgauge.models import networks, trees
from staffgauge.models.fitting import TrainSettings
from staffgauge.models.norm_model import FAMILIES
from staffgauge.plans import end_to_end, reports, results, studies, training
from staffgauge.plans.preparation_sql import CLEAN_FEATURES
from tests.support import assert_same_rows, duck, r2, read_json, read_sample_table


def held_out_r2(scored):
    test_rows = scored[scored["split"] == "test"]
    return r2(test_rows["headcount"], test_rows["prediction"])


def read_csv_files(folder):
    return pd.concat(pd.read_csv(file) for file in folder.glob("*.csv"))


@pytest.fixture(scope="module")
def linear_norms(data_dir):
    """Map each profession to its districts and a reference ridge predictor (NumPy least squares)."""

    def fit_ridge(districts, features):
        raw = districts[features]
        mean = raw.mean().to_numpy()
        std = raw.std(ddof=0).to_numpy()
        penalty = np.sqrt(0.00005 * len(raw)) * np.eye(len(features))
        centred_target = districts["headcount"] - districts["headcount"].mean()
        design_matrix = np.vstack([(raw - mean) / std, penalty])
        weights = np.linalg.lstsq(
            design_matrix, np.append(centred_target, np.zeros(len(features)))
        )[0]
        return (
            lambda values: districts["headcount"].mean()
            + (values - mean) / std @ weights
        )

    cleaned = duck(data_dir, CLEAN_FEATURES).to_pandas().set_index("ilce_kod")
    return {
        profession: (
            districts,
            fit_ridge(districts, list(PROFESSIONS[profession].features)),
        )
        for profession, districts in cleaned.groupby("profession")
    }


def test_linear_norm_matches_ridge_solution(spark, data_dir, linear_norms):
    scored = training.linear_norm_fit(spark, data_dir).toPandas()
    predictions = scored.set_index(["profession", "ilce_kod"])["prediction"]
    for profession, (districts, predict) in linear_norms.items():
        expected = predict(districts[list(PROFESSIONS[profession].features)].to_numpy())
        np.testing.assert_allclose(
            predictions[profession][districts.index], expected, atol=1e-8, rtol=0
        )


def test_each_request_is_scored_or_rejected_exactly_once(
    spark, data_dir, linear_norms, tmp_path
):
    responses = training.predict_requested_norms(
        spark, data_dir, str(tmp_path)
    ).collect()
    requests = read_sample_table(data_dir, "norm_requests").to_pylist()
    pending = {request["request_id"]: request["features"] or [] for request in requests}
    for response in responses:
        provided = {
            entry["feature"]: entry["amount"]
            for entry in pending.pop(response.request_id)
        }
        values = np.array(
            [provided.get(f) for f in PROFESSIONS[response.profession].features], float
        )
        expected = linear_norms[response.profession][1](
            np.where(np.isfinite(values), values, 0)
        )
        assert response.prediction == pytest.approx(expected, rel=1e-8, abs=1e-8)
        assert response.features_given == np.isfinite(values).sum()
        assert response.norm == max(1, round(expected))
    rejected = pd.read_parquet(tmp_path / "rejected_requests")
    assert sorted(rejected["request_id"]) == sorted(pending)
    assert not rejected["profession"].isin(PROFESSIONS).any()


def test_training_job(spark, data_dir, tmp_path):
    scored = training.train_norm_model(spark, data_dir, str(tmp_path)).toPandas()
    run_result = read_json(tmp_path, "veteriner_splines_results.json")
    losses = read_json(tmp_path, "veteriner_splines_history.json")["val_loss"]
    assert scored["ilce_kod"].nunique() == len(scored) == 1000
    assert run_result["test_r2"] == pytest.approx(held_out_r2(scored))
    assert run_result["test_r2"] > 0.6
    assert set(scored["best_round"]) == {np.argmin(losses) + 1}
    assert (
        set(scored["rounds_trained"])
        == {len(losses)}
        == {min(run_result["best_round"] + 15, 100)}
    )


def test_training_with_augmentation_scores_only_real_districts(
    spark, tiny_dir, tmp_path
):
    options = {
        "profession": "gida",
        "family": "ridge",
        "augmentation": ["mixup", "jitter"],
    }
    assert (
        training.train_norm_model(spark, tiny_dir, str(tmp_path), **options).count()
        == 100
    )
    config = read_json(tmp_path, "gida_ridge_results.json")["config"]
    assert config["augmentation"] == ["mixup", "jitter"]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (training.train_norm_model, {"profession": "tekniker"}),
        (training.train_norm_model, {"family": "transformer"}),
        (training.train_norm_model, {"augmentation": ["cutout"]}),
        (training.train_neural_networks, {"networks": ["ridge"]}),
        (studies.holdout_studies, {"methods": ["by_year"]}),
        (end_to_end.staffing_norms_end_to_end, {"start_at": "middle"}),
    ],
)
def test_unknown_option_values_fail_fast(spark, job, options):
    with pytest.raises(ValueError, match="Unknown"):
        job(spark, "no such folder", **options)


def test_validation_curve(spark, data_dir, tmp_path):
    curves = training.validation_curve(spark, data_dir, str(tmp_path)).toPandas()
    for profession in PROFESSIONS:
        curve = (
            curves[curves["profession"] == profession]
            .set_index("round_no")
            .sort_index()
        )
        best_round = curve["val_loss"].idxmin()
        assert list(curve.index) == list(range(1, min(best_round + 15, 100) + 1))
        assert list(curve.index[curve["is_best"]]) == [best_round]
        assert curve["train_loss"].is_monotonic_decreasing
        assert curve["val_r2"][best_round] > 0.4
        assert np.ptp(curve["val_loss"] / (1 - curve["val_r2"])) < 1e-9
        assert (
            read_json(tmp_path, f"{profession}_splines_model.json")["best_round"]
            == best_round
        )


def test_model_grid(spark, data_dir, tmp_path):
    grid = training.train_model_grid(spark, data_dir, str(tmp_path)).toPandas()
    assert len(grid) == len(list(tmp_path.glob("*_results.json"))) == 9
    assert set(grid.index[grid["is_best"]]) == set(
        grid.groupby("profession")["test_r2"].idxmax()
    )
    assert (grid["test_r2"] > 0.5).all()
    assert (grid["test_mae"] ** 2 <= grid["test_mse"]).all()
    sizes = grid[
        ["input_dim", "train_rows", "validation_rows", "test_rows"]
    ].drop_duplicates()
    assert sorted(sizes.to_numpy().tolist()) == [[28, 720, 80, 200], [35, 720, 80, 200]]


def test_completed_runs_are_persisted_when_another_family_fails(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def fail(*_):
        raise RuntimeError("out of trees")

    monkeypatch.setitem(FAMILIES, "forest", FAMILIES["forest"]._replace(fit=fail))
    with pytest.raises(RuntimeError, match="out of trees"):
        training.train_model_grid(spark, tiny_dir, str(tmp_path))
    saved_models = training.load_models(
        spark, str(tmp_path), list(PROFESSIONS), training.GRID_FAMILIES
    )
    assert len(saved_models) == len(list(tmp_path.glob("*_results.json"))) == 6


def test_completed_forests_are_persisted_when_another_forest_fails(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def fail(*_):
        raise RuntimeError("out of trees")

    fit_functions = iter([fail, trees._fit_forest, trees._fit_forest])
    monkeypatch.setattr(trees, "_fit_forest", lambda *args: next(fit_functions)(*args))
    with pytest.raises(RuntimeError, match="out of trees"):
        training.train_model_grid(spark, tiny_dir, str(tmp_path), ["forest"])
    durations = {
        read_json(path)["training_time_seconds"]
        for path in tmp_path.glob("*_results.json")
    }
    assert len(durations) == len(list(tmp_path.glob("*_model.json"))) == 2


def test_interrupted_network_is_usable_and_resumes_to_same_result(
    spark, data_dir, tmp_path, monkeypatch
):
    train = partial(
        training.train_network, spark, data_dir, settings=TrainSettings(rounds=7)
    )
    uninterrupted = train(str(tmp_path / "unbroken")).toArrow()
    interrupted = train(str(tmp_path), stop_after=4).toPandas()
    validation_rows = interrupted[interrupted["split"] == "validation"]
    residuals = validation_rows["headcount"] - validation_rows["prediction"]
    assert set(interrupted["last_epoch"]) == {4}
    assert interrupted["val_mse"][0] == pytest.approx(np.mean(residuals**2), abs=1e-4)

    # Truncate the newer checkpoint file to simulate a disk failure.
    older, newer = sorted(
        tmp_path.glob("*_progress_?.json"), key=lambda f: read_json(f)["save_no"]
    )
    newer.write_text('{"dataset": "veter')
    [restored_model] = training.load_models(
        spark, str(tmp_path), ["veteriner"], ["mlp"]
    )
    restored_epochs = len(read_json(older)["history"]["val_loss"])
    assert 0 < len(restored_model.history.rounds) == restored_epochs < 4

    sum_spy = Mock(wraps=networks.sum_over_shards)
    monkeypatch.setattr(networks, "sum_over_shards", sum_spy)
    assert_same_rows(train(str(tmp_path)), uninterrupted)
    assert sum_spy.call_count == 2 * (7 - restored_epochs)
    assert len(read_json(tmp_path, "veteriner_mlp_history.json")["val_loss"]) == 7


def test_neural_networks(spark, data_dir):
    scored = training.train_neural_networks(spark, data_dir).toPandas()
    parameter_counts = scored.groupby("network")["parameter_count"].first().to_dict()
    assert parameter_counts == {"mlp": 14_529, "resnet": 104_705, "attention": 63_809}
    for _, group in scored.groupby("network"):
        assert len(group) == 1000
        assert held_out_r2(group) > 0.6


def test_network_grid(spark, data_dir):
    grid = training.train_network_grid(
        spark, data_dir, settings=TrainSettings(rounds=10)
    ).collect()
    assert len({(row.profession, row.family) for row in grid}) == 9
    assert all(row.test_r2 > 0.4 for row in grid)


def test_saved_models_are_loaded_and_evaluated(spark, data_dir, tmp_path, caplog):
    evaluated_df = training.evaluate_saved_models(spark, data_dir, str(tmp_path))
    for row in evaluated_df.collect():
        saved_results = read_json(
            tmp_path, "results", f"{row.profession}_splines_test_results.json"
        )
        assert row.surplus + row.deficit + row.balanced == row.num_samples == 200
        assert saved_results["classification_counts"]["dengede"] == row.balanced
        assert saved_results["r2"] == row.r2 > 0.5
    model_dir = str(tmp_path / "models")
    options = {
        "professions": ["gida"],
        "families": ["splines", "mlp"],
        "histogram_bins": 30,
    }
    reevaluated_df = training.evaluate_models(
        spark, data_dir, model_dir, str(tmp_path), **options
    )
    histogram = read_csv_files(tmp_path / "residual_histogram")
    assert (len(histogram), histogram["estimates"].sum()) == (30, 200)
    assert_same_rows(reevaluated_df, evaluated_df.where("profession = 'gida'"))
    assert "gida_mlp" in caplog.text


def test_augmentation_study(spark, data_dir, tmp_path):
    study = studies.augmentation_study(spark, data_dir, str(tmp_path / "1")).toPandas()
    summary = read_json(tmp_path, "1", "augmentation_summary.json")["professions"]
    for profession in PROFESSIONS:
        runs = study.set_index(["profession", "augmentation"]).loc[profession]
        runs = runs.reindex(studies.AUGMENTATIONS)
        assert list(runs["train_size"]) == [720, 1440, 1440, 1440, 1440]
        assert runs["r2"].nunique() == 5 and runs["r2"].min() > 0.5
        np.testing.assert_allclose(runs["r2_lift"], runs["r2"] - runs["r2"]["none"])
        assert list(runs.index[runs["is_best"]]) == [runs["r2"].idxmax()]
        assert summary[profession]["best"]["augmentation"] == runs["r2"].idxmax()
    assert len(read_csv_files(tmp_path / "1/augmentation_comparison")) == 15
    reloaded = results.augmentation_lift(spark, "", folder=str(tmp_path)).toPandas()
    np.testing.assert_allclose(sorted(reloaded["r2_lift"]), sorted(study["r2_lift"]))


def test_province_holdout(spark, data_dir, tmp_path):
    study = studies.province_holdout_study(spark, data_dir, str(tmp_path)).toPandas()
    saved_results = read_json(tmp_path, "external_test_results.json")["province_based"]
    for profession in PROFESSIONS:
        scopes = study[study["profession"] == profession].set_index("scope")
        provinces = scopes.drop(["internal", "external"])
        external = scopes.loc["external"]
        assert set(provinces.index) == set(HELD_OUT_PROVINCES)
        assert saved_results[profession]["external_provinces"] == list(
            HELD_OUT_PROVINCES
        )
        assert provinces["districts"].sum() == external["districts"]
        pooled_mae = np.average(provinces["mae"], weights=provinces["districts"])
        assert pooled_mae == pytest.approx(external["mae"])
        np.testing.assert_allclose(
            scopes["r2_gap"], scopes["r2"] - scopes["r2"]["internal"]
        )
        assert (
            min(
                saved_results[profession]["internal_r2"],
                saved_results[profession]["external_r2"],
            )
            > 0.3
        )


def test_random_holdout(spark, data_dir, tmp_path):
    for row in studies.random_holdout_study(spark, data_dir, str(tmp_path)).collect():
        assert row[1:5] == (560, 80, 160, 200)
        assert row.r2_gap == row.external_r2 - row.internal_r2
        assert min(row.internal_r2, row.external_r2) > 0.3
    assert (
        list(read_csv_files(tmp_path / "external_test_results")["method"])
        == ["holdout"] * 3
    )


def test_holdout_methods_share_output_dir_without_overwriting(
    spark, tiny_dir, tmp_path
):
    studies.province_holdout_study(spark, tiny_dir, str(tmp_path))
    studies.random_holdout_study(spark, tiny_dir, str(tmp_path))
    assert read_json(tmp_path, "external_test_results.json").keys() == {
        "province_based",
        "holdout",
    }
    methods = read_csv_files(tmp_path / "external_test_results")["method"]
    assert sorted(methods) == ["holdout"] * 3 + ["province_based"] * 3


def test_end_to_end_pipeline_resumes_without_raw_tables(spark, data_dir, tmp_path):
    result = end_to_end.staffing_norms_end_to_end(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    scored = result.to_pandas()
    assert list(scored.groupby("profession").size()) == [1000] * 3
    assert all(held_out_r2(group) > 0.5 for _, group in scored.groupby("profession"))
    assert (
        scored["gap"]
        == scored["headcount"] - scored["prediction"].round().clip(lower=1)
    ).all()
    counts = read_csv_files(tmp_path / "status_counts").set_index("profession")
    assert counts["deficit"]["all"] == (scored["status"] == "norm_eksigi").sum()
    resumed_df = end_to_end.staffing_norms_end_to_end(
        spark, "gone", str(tmp_path), start_at="scoring"
    )
    assert_same_rows(resumed_df, result)


def test_reports_use_learned_norms(spark, data_dir, tmp_path):
    table = end_to_end.learned_analysis_tables(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert all(
        r2(table[f"{name}_headcount"], table[f"{name}_norm"]) > 0.5
        for name in PROFESSIONS
    )
    top_deficit = reports.top_deficits(
        spark, "", "ziraat", 1, analysis_dir=str(tmp_path)
    ).first()
    assert (
        top_deficit.gap
        == table.loc[table["ziraat_status"] == "norm_eksigi", "ziraat_gap"].min()
    )
