"""Compare headcounts with staffing norms, per district or per district and profession."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staffgauge.domain import DISTRICT_KEYS, JOIN_KEYS, NAME_COLUMNS, PROFESSIONS
from staffgauge.functions.expressions import (
    aliased_columns,
    is_in,
    record,
    explode_structs,
)
from staffgauge.functions.numbers import NULL_DOUBLE, is_finite
from staffgauge.functions.ratings import assessment
from staffgauge.operators.features import (
    left_join_district_tables,
    geography,
    staff_measure_exprs,
)
from staffgauge.operators.totals import (
    HAS_KEYS,
    get_latest_adult_population,
    aggregate_yearly_totals,
)

# Analysis table columns: district size measures and per-profession gap fields.
SIZE_COLUMNS = ("population", "area", "livestock_2024")
GAP_FIELDS = ("headcount", "norm", "gap", "status")

IS_VALID_NORM_ESTIMATE = (
    f"{HAS_KEYS} AND {is_in('profession', PROFESSIONS)} AND {is_finite('predicted')}"
)
# Sort key whose maximum identifies the latest estimate.
ESTIMATE_RECENCY_KEY = "struct(scored_at, estimate_id, predicted)"


def get_latest_predictions(estimates_df: DataFrame) -> DataFrame:
    """Return each district's latest finite estimates as ``<profession>_prediction`` columns."""
    latest_exprs = {
        f"{name}_prediction": f"max(if(profession = '{name}', {ESTIMATE_RECENCY_KEY}, NULL)).predicted"
        for name in PROFESSIONS
    }
    return (
        estimates_df.filter(IS_VALID_NORM_ESTIMATE)
        .groupBy(JOIN_KEYS)
        .agg(*aliased_columns(**latest_exprs))
    )


def pivot_predictions(scored_df: DataFrame) -> DataFrame:
    """Pivot one row per district and profession to the :func:`get_latest_predictions` schema."""
    pivot_exprs = {
        f"{p}_prediction": f"max(if(profession = '{p}', prediction, NULL))"
        for p in PROFESSIONS
    }
    return scored_df.groupBy(JOIN_KEYS).agg(*aliased_columns(**pivot_exprs))


def compute_staffing_gaps(
    staff_df: DataFrame, predictions_df: DataFrame, drop_missing: bool = False
) -> DataFrame:
    """Return the headcount, prediction, norm, gap and status for each district and profession.

    Null headcounts are treated as zero, or filtered out if ``drop_missing`` is set.
    """
    long_df = unpivot_professions(
        _with_predictions(staff_df, predictions_df), ["headcount", "prediction"]
    )
    if drop_missing:
        long_df = long_df.filter("headcount IS NOT NULL")
    filled_df = long_df.selectExpr(
        "profession",
        *DISTRICT_KEYS,
        *NAME_COLUMNS,
        "nvl(headcount, 0D) AS headcount",
        "prediction",
    )
    return filled_df.select("*", *aliased_columns(**assessment()))


def build_analysis_table(
    tables: Mapping[str, DataFrame], predictions_df: DataFrame
) -> DataFrame:
    """Build one row per district with size and per-profession headcount, norm, gap and status."""
    districts_df = left_join_district_tables(
        _with_predictions(tables["staff"], predictions_df),
        [
            get_latest_adult_population(tables["population"]),
            geography(tables["district_areas"])
            .groupBy(JOIN_KEYS)
            .agg(*aliased_columns(area="max(area)")),
            aggregate_yearly_totals(tables["livestock"], "livestock"),
        ],
    )
    columns = {
        name: name if name in districts_df.columns else NULL_DOUBLE
        for name in SIZE_COLUMNS
    }
    for name in PROFESSIONS:
        headcount = f"nvl({name}_headcount, 0D)"
        gap_exprs = {
            "headcount": headcount,
            **assessment(headcount, f"{name}_prediction"),
        }
        columns |= {f"{name}_{field}": expr for field, expr in gap_exprs.items()}
    return districts_df.select(
        *DISTRICT_KEYS, *NAME_COLUMNS, *aliased_columns(**columns)
    )


def unpivot_professions(
    districts_df: DataFrame, fields: Sequence[str] = GAP_FIELDS
) -> DataFrame:
    """Unpivot the ``<profession>_<field>`` columns to one row per profession."""
    column_maps = {
        name: {field: f"{name}_{field}" for field in fields} for name in PROFESSIONS
    }
    value_columns = {
        column for columns in column_maps.values() for column in columns.values()
    }
    id_columns = [
        column for column in districts_df.columns if column not in value_columns
    ]
    unpivot_expr = explode_structs(
        record(profession=f"'{name}'", **columns)
        for name, columns in column_maps.items()
    )
    return districts_df.selectExpr(*id_columns, unpivot_expr).selectExpr(
        "profession", *id_columns, *fields
    )


def _with_predictions(staff_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    headcounts = {
        f"{p}_headcount": staff_measure_exprs(staff_df, p)["headcount"]
        for p in PROFESSIONS
    }
    return staff_df.select(
        *DISTRICT_KEYS, *NAME_COLUMNS, *aliased_columns(**headcounts)
    ).join(predictions_df, JOIN_KEYS, "left")
