"""Tests that augmented rows match their formulas and expected distributions."""

import numpy as np
import pytest

from staffgauge.domain import FEATURES, PROFESSIONS
from staffgauge.operators.augment import METHODS, augment_training_rows
from staffgauge.plans import augmentation
from staffgauge.plans.preparation_sql import CLEAN_FEATURES
from tests.support import assert_same_rows, duck, frame


def group_by_profession(data_dir, result_df):
    """Yield each profession's result rows, cleaned districts indexed by code, and features."""
    cleaned = duck(data_dir, CLEAN_FEATURES).to_pandas().set_index("ilce_kod")
    groups = dict(list(result_df.toPandas().groupby("profession")))
    assert groups.keys() == PROFESSIONS.keys()
    for name, rows in groups.items():
        features = list(PROFESSIONS[name].features)
        assert (
            rows[[column for column in FEATURES if column not in features]]
            .isna()
            .all(axis=None)
        )
        yield rows, cleaned[cleaned["profession"] == name], features


def assert_moments(values, mean, stddev):
    """Assert each column's mean and variance match expectations within five standard errors."""
    values = np.asarray(values)
    sqrt_n = np.sqrt(np.isfinite(values).sum(axis=0))
    squared_diffs = np.square(values - mean)
    assert (np.abs(np.nanmean(values, axis=0) - mean) < 5 * stddev / sqrt_n).all()
    variance_stderr = np.nanstd(squared_diffs, axis=0) / sqrt_n
    assert (
        np.abs(np.nanmean(squared_diffs, axis=0) - stddev**2) < 5 * variance_stderr
    ).all()


def assert_blended(rows, districts, features, partner_weight):
    assert sorted(rows["sample_no"]) == list(range(1, len(districts) // 2 + 1))
    parents, partners = (
        districts.loc[rows[f"{role}_ilce_kod"], ["headcount", *features]].to_numpy()
        for role in ("parent", "partner")
    )
    expected = parents + partner_weight.to_numpy()[:, None] * (partners - parents)
    np.testing.assert_allclose(rows[features], expected[:, 1:], rtol=1e-7, atol=1e-7)
    np.testing.assert_allclose(rows["headcount"], np.maximum(expected[:, 0], 0.1))


def test_noise(spark, data_dir):
    result_df = augmentation.augment_noise(spark, data_dir)
    for rows, districts, features in group_by_profession(data_dir, result_df):
        assert sorted(rows["sample_no"]) == list(range(1, len(districts) + 1))
        assert 0.58 <= rows["parent_ilce_kod"].nunique() / len(districts) <= 0.68
        columns = ["headcount", *features]
        parents = districts.loc[rows["parent_ilce_kod"], columns].to_numpy()
        noise = ((rows[columns] - parents) / districts[columns].std(ddof=0)).to_numpy()
        assert_moments(noise[:, 1:], 0, 0.1)
        assert_moments(noise[parents[:, 0] >= 2, 0], 0, 0.05)
        assert np.abs(np.triu(np.corrcoef(noise[:, 1:].T), 1)).max() < 5 / np.sqrt(
            len(rows)
        )
        assert rows["headcount"].min() == 0.1


def test_smote(spark, data_dir):
    result_df = augmentation.augment_smote(spark, data_dir)
    for rows, districts, features in group_by_profession(data_dir, result_df):
        assert_blended(rows, districts, features, rows["weight"])
        assert_moments(rows["weight"], 0.5, 0.8 / np.sqrt(12))
        points, ranks = districts[features], []
        for parent, partner in zip(rows["parent_ilce_kod"], rows["partner_ilce_kod"]):
            sq_distances = np.square(
                points.to_numpy() - points.loc[parent].to_numpy()
            ).sum(axis=1)
            ranks.append(
                (sq_distances < sq_distances[points.index.get_loc(partner)]).sum()
            )
        assert set(ranks) == {1, 2, 3, 4, 5}
        assert_moments(ranks, 3, np.sqrt(2))


def test_mixup(spark, data_dir):
    result_df = augmentation.augment_mixup(spark, data_dir)
    for rows, districts, features in group_by_profession(data_dir, result_df):
        assert_blended(rows, districts, features, 1 - rows["weight"])
        assert_moments(rows["weight"], 0.5, np.sqrt(1 / 7.2))
        assert rows["weight"].between(0, 1).all()
        assert (rows["parent_ilce_kod"] != rows["partner_ilce_kod"]).all()


def test_jitter(spark, data_dir):
    result_df = augmentation.augment_jitter(spark, data_dir)
    for rows, districts, features in group_by_profession(data_dir, result_df):
        jittered = rows.set_index("ilce_kod").loc[districts.index]
        assert (jittered["headcount"] == districts["headcount"]).all()
        assert ((jittered[features] == 0) == (districts[features] == 0)).all(axis=None)
        factors = jittered[features] / districts[features]
        assert 0.95 <= factors.min(axis=None) and factors.max(axis=None) <= 1.05
        assert_moments(factors, 1, 0.1 / np.sqrt(12))


def test_augmented_training_set(spark, data_dir):
    result_df = augmentation.augmented_training_set(spark, data_dir)
    for rows, _, features in group_by_profession(data_dir, result_df):
        expected_counts = {"original": 1000, "noise": 240, "smote": 240, "mixup": 240}
        assert (
            rows.groupby("origin")["sample_id"].nunique().to_dict() == expected_counts
        )
        train = rows[rows["split"] == "train"]
        source_ids = {
            *rows["parent_ilce_kod"].dropna(),
            *rows["partner_ilce_kod"].dropna(),
        }
        assert len(train) == 1440
        assert source_ids <= set(train.loc[train["origin"] == "original", "sample_id"])
        np.testing.assert_allclose(train[features].mean(), 0, atol=1e-9)
        np.testing.assert_allclose(train[features].std(ddof=0), 1)


def make_small_training_sets(spark, **train_sizes):
    rng = np.random.default_rng(6)
    rows = [
        (
            name,
            code,
            "train" if code < size else "test",
            float(code % 4),
            rng.normal(size=2),
        )
        for name, size in train_sizes.items()
        for code in range(size + 2)
    ]
    schema = "profession STRING, ilce_kod BIGINT, split STRING"
    schema += ", headcount DOUBLE, vector ARRAY<DOUBLE>"
    return frame(spark, schema, rows), dict.fromkeys(train_sizes, ["x", "y"])


def test_combined_methods_are_independent_of_partitioning(spark):
    df, features = make_small_training_sets(spark, many=658, few=4, one=1)
    augmented = augment_training_rows(df, features, METHODS).toArrow()
    sizes = augmented.to_pandas().query("split == 'train'").groupby("profession").size()
    assert sizes.to_dict() == {"many": 658 + 3 * 164 + 658, "few": 4 + 3 + 4, "one": 2}
    assert_same_rows(
        augment_training_rows(df.repartition(5), features, METHODS), augmented
    )


@pytest.mark.parametrize(
    ("methods", "factor"), [(["cutout"], 1), ([], 1), (["noise"], -1)]
)
def test_invalid_settings_are_rejected(spark, methods, factor):
    with pytest.raises(ValueError):
        augment_training_rows(*make_small_training_sets(spark, a=3), methods, factor)
