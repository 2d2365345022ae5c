"""Tests for exact order statistics, imputation, clipping and scaling against NumPy references."""

import numpy as np
import pytest

from staffgauge.operators.cleaning import clean, fit_cleaning
from staffgauge.operators.feature_sets import pack_features, unpack_features
from staffgauge.operators.quantiles import compute_order_statistics
from staffgauge.operators.scaling import fit_scaling, deserialize_scaling, standardize
from staffgauge.plans import preparation
from staffgauge.plans.features_sql import INPUT_CELLS
from staffgauge.plans.preparation_sql import CLEAN_FEATURES
from tests.support import duck, frame, read_json, tuples


def assert_exact_order_statistics(spark, data_type, all_series, max_listed):
    rows = [
        (series_id, value)
        for series_id, values in enumerate(all_series)
        for value in values
    ]
    ranks = [f"(count - 1) * {step} DIV 22" for step in range(23)] + [
        "NULL",
        "-1",
        "count",
    ]
    actual = compute_order_statistics(
        frame(spark, f"series INT, value {data_type}", rows), ranks, max_listed
    )
    for series_id, values in enumerate(all_series):
        non_null = sorted(value for value in values if value is not None)
        expected = [
            non_null[(len(non_null) - 1) * step // 22] if non_null else None
            for step in range(23)
        ]
        assert actual[series_id] == (
            len(non_null),
            values.count(None),
            [*expected, None, None, None],
        )


@pytest.mark.parametrize("max_listed", [2, 4096])
def test_order_statistics_are_exact_for_edge_case_doubles(spark, max_listed):
    rng = np.random.default_rng(1)
    edge_cases = [
        rng.normal(size=3000),
        np.exp(rng.normal(scale=150, size=2000)) * rng.choice([-1, 1], 2000),
        1e15 + rng.integers(0, 500, 2000),
        np.concatenate([np.full(1000, 7.0), rng.normal(7, 1e-9, 2000)]),
        1 + 0.5 ** np.arange(7, 53),
        np.array(
            [
                -1.7e308,
                1.7e308,
                1.69e308,
                1.695e308,
                0.0,
                -0.0,
                5e-324,
                1e-323,
                1.5e-323,
            ]
        ),
    ]
    all_series = [
        *(values.tolist() for values in edge_cases),
        [None, None],
        [None, 3.0],
    ]
    assert_exact_order_statistics(spark, "DOUBLE", all_series, max_listed)


def test_order_statistics_are_exact_for_integers_beyond_double_precision(spark):
    near_max = [2**63 - 1 - offset for offset in range(3000)]
    assert_exact_order_statistics(
        spark, "BIGINT", [near_max, [-(2**63), 0, 1, 2**53 + 1]], max_listed=2
    )


def cleaned(spark, features, schema, rows):
    packed_df = pack_features(frame(spark, schema, rows), features)
    return unpack_features(
        clean(packed_df, fit_cleaning(packed_df, features)), features
    )


def test_only_ratios_and_workloads_are_clipped(spark):
    rows = [("a", value, value, None) for value in (1.0, 2.0, 3.0, 10.0)]
    schema = "profession STRING, area DOUBLE, work_count DOUBLE, staff_age DOUBLE"
    result = tuples(
        cleaned(spark, {"a": ["area", "work_count", "staff_age"]}, schema, rows)
    )
    _, area, work_count, staff_age = zip(*result)
    assert area == (1, 2, 3, 10)
    assert work_count == pytest.approx((1.03, 2, 3, 9.79))
    assert staff_age == (0, 0, 0, 0)


def test_features_and_medians_are_per_profession(spark):
    rows = [("a", v, 9.0) for v in (1.0, 2.0, 3.0, 10.0, None)]
    rows += [("b", None, 4.0), ("b", 7.0, None)]
    features = {"a": ["area"], "b": ["population", "area"]}
    result_df = cleaned(
        spark, features, "profession STRING, area DOUBLE, population DOUBLE", rows
    )
    assert (
        tuples(result_df)
        == [("a", v, None) for v in (1, 2, 2.5, 3, 10)] + [("b", 7, 4)] * 2
    )


def test_clip_bounds_account_for_imputed_values(spark):
    rng = np.random.default_rng(2)
    shapes = [(1, 0), (1, 5), (2, 400), (3, 150), (7, 3), (200, 900)]
    columns = {
        str(shape): [*rng.lognormal(size=shape[0]), *[None] * shape[1]]
        for shape in shapes
    }
    rows = [(name, [value]) for name, values in columns.items() for value in values]
    df = frame(spark, "profession STRING, vector ARRAY<DOUBLE>", rows)
    for name, bounds in fit_cleaning(
        df, dict.fromkeys(columns, ["work_count"])
    ).items():
        values = np.array(columns[name], float)
        imputed = np.nan_to_num(values, nan=np.nanmedian(values))
        assert bounds["work_count"] == pytest.approx(
            np.quantile(imputed, [0.5, 0.01, 0.99]), rel=1e-12
        )


def test_scaling_uses_population_stddev_and_only_centers_constant_features(spark):
    schema = "profession STRING, vector ARRAY<DOUBLE>"
    features = dict.fromkeys("ab", ["x", "y"])
    scaling = fit_scaling(
        frame(spark, schema, [("a", [x, 0.1]) for x in (1, 2, 3, 10)]), features
    )
    assert scaling["a"] == {"x": pytest.approx((4, 3.535534)), "y": (0.1, 0)}
    scaled_df = standardize(
        frame(spark, schema, [("a", [4, 2.1]), ("b", [5, 6])]), scaling
    )
    assert tuples(scaled_df) == [("a", [0, 2]), ("b", [5, 6])]


def test_prepared_features_are_scaled_with_train_statistics(spark, data_dir, tmp_path):
    keys = ["profession", "ilce_kod"]
    prepared = preparation.prepare_training_sets(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    prepared = prepared.set_index(keys).sort_index()
    unscaled = duck(data_dir, CLEAN_FEATURES).to_pandas().set_index(keys).sort_index()
    scaling = deserialize_scaling(read_json(tmp_path, "scaling.json"))
    assert [len(scales) for scales in scaling.values()] == [28, 35, 35]
    assert (prepared.groupby("ilce_kod")["split"].nunique() == 1).all()
    for profession, scales in scaling.items():
        scaled = prepared.loc[profession]
        raw = unscaled.loc[profession][list(scales)]
        train = raw[scaled["split"] == "train"]
        assert len(train) == 720
        expected = (raw - train.mean()) / train.std(ddof=0)
        np.testing.assert_allclose(scaled[list(scales)], expected, atol=1e-9)
        np.testing.assert_allclose(
            [scale.mean for scale in scales.values()], train.mean()
        )
        assert (
            scaled.drop(columns=["il_kod", "split", "headcount", *scales])
            .isna()
            .all(axis=None)
        )


def test_strict_preparation_fits_on_train_split_only(spark, tiny_dir):
    datasets = preparation.training_sets(spark, tiny_dir, ["gida"], strict=True)
    train_codes = [
        row.ilce_kod for row in datasets.rows.where("split = 'train'").collect()
    ]
    feature_values = (
        duck(tiny_dir, INPUT_CELLS).to_pandas().query("profession == 'gida'")
    )
    medians = (
        feature_values[feature_values["ilce_kod"].isin(train_codes)]
        .groupby("feature")["raw"]
        .median()
    )
    fill_values = {
        feature: bounds.fill for feature, bounds in datasets.cleaning["gida"].items()
    }
    assert fill_values == pytest.approx(
        medians.drop(["staff_age", "staff_efficiency"]).to_dict()
    )


def test_unknown_profession_is_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="Unknown profession 'tekniker'"):
        preparation.prepare_training_sets(spark, tiny_dir, professions=["tekniker"])


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    grouped = (
        duck(data_dir, INPUT_CELLS)
        .to_pandas()
        .groupby(["profession", "feature"])["raw"]
    )
    estimates = preparation.feature_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == 98
    for row in estimates:
        values = np.sort(grouped.get_group((row.profession, row.feature)).dropna())
        assert row.value_count == len(values)
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            min_rank = np.floor((quantile - 0.001) * len(values)) - 1
            max_rank = np.ceil((quantile + 0.001) * len(values))
            low, high = values[
                np.clip([min_rank, max_rank], 0, len(values) - 1).astype(int)
            ]
            assert low <= estimate <= high
