"""Baseline staffing norm based only on workload. Does not require a trained model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from staffgauge.domain import DISTRICT_KEYS, PROFESSIONS
from staffgauge.functions.expressions import aliased_columns
from staffgauge.functions.ratings import relative_status, status_counts
from staffgauge.operators.cleaning import clean, fit_cleaning
from staffgauge.operators.feature_sets import unpack_features
from staffgauge.operators.features import staff_by_profession
from staffgauge.operators.totals import work_totals
from staffgauge.storage import materialize


def classify_by_workload(staff_df: DataFrame, workload_df: DataFrame) -> DataFrame:
    """Regress headcount on cleaned work count per profession; return the fit and status counts."""
    joined_df = staff_by_profession(staff_df).join(
        work_totals(workload_df), ["profession", *DISTRICT_KEYS], "left"
    )
    input_columns = aliased_columns(
        headcount="nvl(headcount, 0D)", vector="array(double(work_count))"
    )
    inputs_df = materialize(joined_df.select("profession", *input_columns))
    features = dict.fromkeys(PROFESSIONS, ["work_count"])
    cleaned_df = unpack_features(
        clean(inputs_df, fit_cleaning(inputs_df, features)), features
    )

    slope = (
        "if(min(work_count) = max(work_count), 0D, regr_slope(headcount, work_count))"
    )
    intercept = f"avg(headcount) - {slope} * avg(work_count)"
    fit_aggs = aliased_columns(districts="count(*)", slope=slope, intercept=intercept)
    # Safe to broadcast: one row per profession, regardless of the number of districts.
    fit_df = broadcast(cleaned_df.groupBy("profession").agg(*fit_aggs))
    status = relative_status("headcount", "(intercept + slope * work_count)")
    counts = status_counts("balanced", "surplus", "deficit", status=status)
    return (
        cleaned_df.join(fit_df, "profession")
        .groupBy(fit_df.columns)
        .agg(*aliased_columns(**counts))
    )
