"""Tests for scalar and aggregate expressions using synthetic inputs."""

import math
from decimal import Decimal, InvalidOperation

import numpy as np
import pytest

from staffgauge.functions import draws, numbers, ratings
from staffgauge.functions.expressions import literal, aliased_columns, position_in
from staffgauge.functions.metrics import error_metrics
from tests.support import INF, NAN, evaluate, frame


def assert_evaluates_to(spark, expression, data_type, cases):
    assert evaluate(spark, expression, data_type, cases) == list(cases.values())


def test_parse_decimal_comma(spark):
    valid = {
        "1,5": 1.5,
        " 1.5 ": 1.5,
        "+1,50": 1.5,
        "-2": -2,
        ",5": 0.5,
        "3,": 3,
        "1E2": 100,
    }
    invalid = ["", " ", None, "1.234,5", "1d", "1f", "nan", "inf", "1e999", "0x10", "."]
    invalid += ["1\n", "\t1", "١٢"]
    assert_evaluates_to(
        spark,
        numbers.parse_decimal_comma("x"),
        "STRING",
        valid | dict.fromkeys(invalid),
    )


def test_integer_parsing_is_exact_across_int64_range(spark):
    small = {
        "45": 45,
        "45.0": 45,
        " 045": 45,
        "4.5e1": 45,
        "450e-1": 45,
        "-0.0": 0,
        "1e3": 1000,
    }
    large = {
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = ["45.5", "45,0", "x", "", None, str(2**63), "1e99"]
    invalid += ["45." + "0" * 40 + "1", "1e-999999999"]
    assert_evaluates_to(
        spark,
        numbers.parse_whole("x"),
        "STRING",
        small | large | dict.fromkeys(invalid),
    )


def parse_decimal_or_nan(text):
    try:
        return Decimal(text)
    except InvalidOperation:
        return Decimal("NaN")


def test_parsing_matches_python_decimal_on_random_strings(spark):
    rng = np.random.default_rng(12)
    alphabet = list("0000123459999..eE+- ")
    texts = {"".join(rng.choice(alphabet, rng.integers(1, 13))) for _ in range(30_000)}
    values = {text: parse_decimal_or_nan(text) for text in sorted(texts)}
    doubles = {
        text: float(v) if math.isfinite(v) else None for text, v in values.items()
    }
    integers = {
        text: (
            int(v)
            if math.isfinite(v) and -(2**63) <= v < 2**63 and v == int(v)
            else None
        )
        for text, v in values.items()
    }
    assert_evaluates_to(spark, numbers.parse_decimal("x"), "STRING", doubles)
    assert_evaluates_to(spark, numbers.parse_whole("x"), "STRING", integers)


def test_non_finite_values_and_ratios_become_null(spark):
    assert_evaluates_to(
        spark,
        numbers.finite("x"),
        "DOUBLE",
        {1e308: 1e308, NAN: None, -INF: None, None: None},
    )
    assert_evaluates_to(
        spark,
        numbers.ratio("6D", "x"),
        "DOUBLE",
        {3: 2, 0: None, None: None, 1e-320: None},
    )


def test_relative_change_is_zero_for_zero_baseline(spark):
    assert_evaluates_to(
        spark, numbers.relative_change("x", "150D"), "DOUBLE", {100.0: 0.5, 0.0: 0.0}
    )


def test_literal_escapes_special_characters(spark):
    for text in ["it's", "back\\slash", "\\'", "a\nb", "İ ı", "${env:HOME}", "%_"]:
        assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_unlisted_values_sort_last(spark):
    assert_evaluates_to(
        spark, position_in("x", ["b", "a"]), "STRING", {"b": 1, "a": 2, "z": 3, None: 3}
    )


# Columns: headcount, prediction, norm, gap, relative status, absolute status.
STATUS_CASES = [
    (0.0, 0.1, 1.0, -1.0, "dengede", "dengede"),
    (6.0, 5.0, 5.0, 1.0, "norm_fazlasi", "norm_fazlasi"),
    (4.0, 5.0, 5.0, -1.0, "norm_eksigi", "norm_eksigi"),
    (10.0, 10.5, 10.0, 0.0, "dengede", "dengede"),
    (3.0, 2.5, 2.0, 1.0, "norm_fazlasi", "dengede"),
    (1.0, -0.5, 1.0, 0.0, "norm_fazlasi", "norm_fazlasi"),
    (2.0, None, None, None, "belirsiz", "belirsiz"),
]


def test_norm_gap_and_status(spark):
    df = frame(
        spark,
        "headcount DOUBLE, prediction DOUBLE",
        (case[:2] for case in STATUS_CASES),
    )
    absolute_status = ratings.absolute_status("headcount - prediction")
    assert (
        df.select(
            "*", *aliased_columns(**ratings.assessment(), plain=absolute_status)
        ).collect()
        == STATUS_CASES
    )


def test_bands_and_labels(spark):
    bands = {0.9: "excellent", 0.7: "good", 0.5: "moderate", 0.49: "poor", None: "poor"}
    assert_evaluates_to(spark, ratings.r2_band("x"), "DOUBLE", bands)
    assert_evaluates_to(
        spark,
        ratings.status_label("x"),
        "STRING",
        {"norm_eksigi": "Eksik", "?": "Belirsiz"},
    )
    assert_evaluates_to(
        spark, ratings.status_description("x"), "STRING", {"?": "Bilinmeyen durum"}
    )
    names = {"": "Bilinmiyor", None: "Bilinmiyor", " ": " "}
    assert_evaluates_to(spark, ratings.display_name("x"), "STRING", names)


def compute_metrics(spark, pairs):
    metrics = aliased_columns(**error_metrics(observed="y", predicted="p"))
    return frame(spark, "y DOUBLE, p DOUBLE", pairs).agg(*metrics).first()


def test_error_metrics(spark):
    expected = (6, 0.766667, 0.793333, 0.890693, 0.927879, 42.666667)
    actual = compute_metrics(spark, [case[:2] for case in STATUS_CASES[:6]])
    assert tuple(actual) == pytest.approx(expected, abs=1e-6)


def test_error_metrics_with_constant_observations(spark):
    assert compute_metrics(spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)]).r2 == 0
    assert compute_metrics(spark, [(0.0, 1.0), (0.0, 2.0)]).mape == 0


@pytest.mark.parametrize(
    ("draw", "mean", "variance"),
    [
        (draws.uniform("ticket", 0), 0.5, 1 / 12),
        (draws.between("ticket", 0, 0.1, 0.9), 0.5, 0.64 / 12),
        (draws.position("ticket", 0, "6"), 3.5, 35 / 12),
        (draws.normal("ticket", 0), 0, 1),
        (draws.symmetric_beta("ticket", 0, 0.4), 0.5, 1 / 7.2),
        (draws.symmetric_beta("ticket", 0, 3.0), 0.5, 1 / 28),
    ],
    ids=[
        "uniform",
        "between",
        "position",
        "normal",
        "u-shaped beta",
        "bell-shaped beta",
    ],
)
def test_random_draws_match_expected_moments_and_are_uncorrelated(
    spark, draw, mean, variance
):
    seeds_df = spark.range(100_000).selectExpr(
        f"{draws.ticket(1, 'test', 'id')} AS ticket"
    )
    samples = seeds_df.selectExpr(draw, draws.uniform("ticket", 1)).toArrow()
    values, uniform_values = (column.to_numpy() for column in samples.columns)
    squared_diffs = np.square(values - mean)
    sqrt_n = len(values) ** 0.5
    assert abs(values.mean() - mean) < 5 * values.std() / sqrt_n
    assert abs(squared_diffs.mean() - variance) < 5 * squared_diffs.std() / sqrt_n
    assert abs(np.corrcoef(values, uniform_values)[0, 1]) < 5 / sqrt_n
