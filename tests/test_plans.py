"""Tests for physical plan properties that matter on large and skewed tables."""

import re

import pytest

from staffgauge.operators.joins import left_join_skewed, prepare_lookup_join
from staffgauge.operators.ranking import add_row_numbers
from staffgauge.plans import estimates, features, reports, results
from staffgauge.storage import materialize
from tests.support import assert_same_rows, configured, executed_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_each_feature_source_is_read_and_shuffled_once(spark, tiny_dir):
    plan = executed_plan(features.model_inputs(spark, tiny_dir))
    assert plan.count("FileScan") == count_shuffles(plan) == 8
    assert "remark" not in plan


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (features.staff_numbers, 0),
        (features.workload_totals, 1),
        (reports.gap_table, 2),
        (estimates.regression_metrics, 2),
        (results.training_curves, 1),
        (results.early_stop_points, 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_query_has_minimal_shuffles_and_no_python_udfs(
    spark, tiny_dir, query, expected
):
    plan = executed_plan(query(spark, tiny_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir):
    plan = executed_plan(reports.top_deficits(spark, tiny_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_lookup_pushes_down_key_filters_to_every_scan(spark, tiny_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(reports.district_lookup(spark, tiny_dir))
    assert plan.count("EqualTo(ilce_kod,") == plan.count("FileScan") == 5


def test_pagination_pushes_down_district_filter_to_every_scan(spark, tiny_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(reports.district_page(spark, tiny_dir, limit=3))
    assert plan.count("In(ilce_kod,") == plan.count("FileScan") == 5


def test_result_file_is_parsed_once(spark, tiny_dir):
    assert (
        executed_plan(results.augmentation_lift(spark, tiny_dir)).count("from_json")
        == 1
    )


@pytest.fixture
def skewed(spark):
    """A DataFrame with a third of its rows on key 0, with AQE thresholds set to detect the skew."""
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, skew_conf):
        yield spark.range(30_000).selectExpr(
            "if(id % 3 = 0, 0, id % 900) AS key", "hash(id) load"
        )


def test_left_join_splits_skewed_partition(spark, skewed):
    unique_keys_df = materialize(spark.range(1000).toDF("key"))
    joined_df = left_join_skewed(unique_keys_df, skewed, ["key"])
    assert "skew=true" in executed_plan(joined_df)
    assert_same_rows(joined_df, unique_keys_df.join(skewed, "key", "left"))


def test_lookup_is_broadcast_only_when_small(skewed):
    counts_df = skewed.groupBy("key").count()
    assert "BroadcastHashJoin" in executed_plan(
        skewed.join(prepare_lookup_join(counts_df), "key")
    )
    assert "skew=true" in executed_plan(
        skewed.join(prepare_lookup_join(counts_df, max_rows=10), "key")
    )


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5000).selectExpr(
        "string(id % 7 = 0) AS kind", "hash(id) % 5 AS size", "id"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, counts = add_row_numbers(df, ["size", "id"], within="kind")
    assert numbered_df.rdd.getNumPartitions() == 8
    assert counts == {"false": 4285, "true": 715}
    assert [row.row_no for row in sorted(numbered_df.collect())] == [
        *range(1, 4286),
        *range(1, 716),
    ]
    assert add_row_numbers(df.filter("false"), ["id"])[0].count() == 0
