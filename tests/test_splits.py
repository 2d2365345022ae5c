"""Splits have exact sizes, are random, and depend only on the seed and the districts."""

import json
from collections import Counter
from dataclasses import asdict

import numpy as np
import pytest

from staffgauge.domain import HELD_OUT_PROVINCES
from staffgauge.operators.splits import (
    NESTED_FRACTIONS,
    STANDARD_FRACTIONS,
    Split,
    fit_split,
)
from staffgauge.plans import preparation


def districts(spark, count, partitions=3):
    return spark.range(count, numPartitions=partitions).selectExpr(
        "5000000000 + id AS ilce_kod"
    )


def get_split_assignments(df, **options):
    return dict(fit_split(df, **options).assign(df).collect())


@pytest.mark.parametrize(
    ("count", "shares", "sizes"),
    [
        (916, STANDARD_FRACTIONS, {"test": 184, "validation": 74, "train": 658}),
        (
            916,
            NESTED_FRACTIONS,
            {"external": 184, "test": 147, "validation": 74, "train": 511},
        ),
        (
            2_000_000,
            STANDARD_FRACTIONS,
            {"test": 400_000, "validation": 160_000, "train": 1_440_000},
        ),
        (3, STANDARD_FRACTIONS, {"test": 1, "validation": 1, "train": 1}),
        (1, STANDARD_FRACTIONS, {"test": 1}),
        (0, STANDARD_FRACTIONS, {}),
    ],
)
def test_sizes_are_exact(spark, count, shares, sizes):
    df = districts(spark, count)
    split = fit_split(df, shares)
    assert dict(split.assign(df).groupBy("split").count().collect()) == sizes
    assert +Counter(split.sizes) == sizes


def test_assignment_depends_on_seed_but_not_partitioning_or_row_order(spark):
    baseline = get_split_assignments(districts(spark, 500, partitions=1))
    assert (
        get_split_assignments(
            districts(spark, 500).orderBy("ilce_kod", ascending=False)
        )
        == baseline
    )
    assert get_split_assignments(districts(spark, 500), seed=43) != baseline


def test_assignment_is_uncorrelated_with_district_code_order(spark):
    assignments = get_split_assignments(districts(spark, 20_000))
    is_test = np.array([assignments[code] == "test" for code in sorted(assignments)])
    test_fractions = is_test.reshape(10, -1).mean(axis=1)
    assert np.abs(test_fractions - 0.2).max() < 5 * np.sqrt(0.2 * 0.8 / 2000)
    assert abs(np.corrcoef(is_test[1:], is_test[:-1])[0, 1]) < 5 / np.sqrt(len(is_test))


def test_reloaded_split_preserves_assignments_for_a_subset(spark):
    df = districts(spark, 300)
    reloaded = Split(**json.loads(json.dumps(asdict(fit_split(df)))))
    assert (
        set(reloaded.assign(districts(spark, 100)).collect())
        < get_split_assignments(df).items()
    )


def test_split_jobs(spark, data_dir):
    standard_df = (
        preparation.split_train_validation_test(spark, data_dir)
        .groupBy("split")
        .count()
    )
    nested_df = (
        preparation.split_nested_holdout(spark, data_dir).groupBy("split").count()
    )
    assert dict(standard_df.collect()) == {"test": 200, "validation": 80, "train": 720}
    assert dict(nested_df.collect()) == {
        "external": 200,
        "test": 160,
        "validation": 80,
        "train": 560,
    }


def test_only_exact_province_names_are_held_out(spark, data_dir, caplog):
    provinces = [*HELD_OUT_PROVINCES, "Nowhere"]
    rows = preparation.split_by_province(spark, data_dir, provinces).collect()
    for row in rows:
        assert (
            row.held_out
            == (row.split == "external")
            == (row.il_adi in HELD_OUT_PROVINCES)
        )
    sizes = Counter(row.split for row in rows)
    internal_count = len(rows) - sizes["external"]
    assert sizes["external"] > 0
    assert sizes["test"] == np.ceil(internal_count / 5)
    assert sizes["validation"] == np.ceil((internal_count - sizes["test"]) / 8)
    assert "['Nowhere']" in caplog.text
