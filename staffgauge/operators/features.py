"""Build features per district and profession from the staff register and raw tables.

Each source is aggregated to one row per district before joining, and all joins use the same
keys, so each source is shuffled once. Columns missing from a source are omitted, along with
any features derived from them.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from staffgauge.domain import (
    ALL_PROFESSIONS,
    FEATURES,
    DISTRICT_KEYS,
    JOIN_KEYS,
    NAME_COLUMNS,
    PROFESSIONS,
    STAFF_MEASURES,
    YEARS,
)
from staffgauge.functions.expressions import (
    case_when,
    aliased_columns,
    is_in,
    record,
    explode_structs,
    with_columns,
)
from staffgauge.functions.numbers import NULL_DOUBLE, finite, parse_decimal_comma, ratio
from staffgauge.operators import totals
from staffgauge.operators.joins import has_hot_key, left_join_skewed
from staffgauge.operators.ranking import top_n_per_group
from staffgauge.session import run_concurrently
from staffgauge.storage import materialize

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

YEARLY_MEASURES = ("livestock", "farmland", "production")

# Register codes for central ("evet", yes) and non-central ("hayır", no) districts.
CENTRAL_FLAGS = {"E": "1", "H": "0"}

# Ratio name -> (numerator, denominator). Yearly measures resolve to their latest year's total.
DISTRICT_RATIOS = {
    "population_density": ("population", "area"),
    "livestock_per_population": ("livestock", "population"),
    "livestock_per_area": ("livestock", "area"),
    "farmland_per_area": ("farmland", "area"),
    "inspections_per_population": ("inspections", "population"),
    "inspections_per_livestock": ("inspections", "livestock"),
}
WORK_RATIOS = {
    f"work_per_{divisor}": ("work_count", divisor)
    for divisor in ("population", "livestock", "area", "farmland", "production")
}


def _double_types(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "double")


def _yearly_columns(measure: str) -> list[str]:
    return [f"{measure}_{suffix}" for suffix in (*YEARS, "mean")]


# Full feature table schema: every possible column and its type, in output order.
FEATURE_TABLE_TYPES = {
    **dict.fromkeys(DISTRICT_KEYS, "bigint"),
    **dict.fromkeys(NAME_COLUMNS, "string"),
    "area": "double",
    "merkez_ilce_mi": "string",
    "central_flag": "int",
    **_double_types("population", "population_density"),
    **_double_types(
        *_yearly_columns("livestock"), "livestock_per_population", "livestock_per_area"
    ),
    **_double_types(
        *_yearly_columns("farmland"), "farmland_trend", "farmland_per_area"
    ),
    **_double_types(*_yearly_columns("production")),
    "inspections": "bigint",
    **_double_types("inspections_per_population", "inspections_per_livestock"),
    **dict.fromkeys(totals.WORK_AMOUNTS, "bigint"),
    **_double_types(*WORK_RATIOS, *STAFF_MEASURES),
}


def staff_measure_exprs(staff_df: DataFrame, profession: str) -> dict[str, str]:
    """Build SQL to parse a profession's headcount, mean age and efficiency (null if absent)."""
    return {
        measure: (
            parse_decimal_comma(column) if column in staff_df.columns else NULL_DOUBLE
        )
        for measure, column in PROFESSIONS[profession].staff_columns.items()
    }


def staff_by_profession(staff_df: DataFrame) -> DataFrame:
    """Unpivot the staff register to one row of numeric measures per district and profession."""
    unpivot_expr = explode_structs(
        record(profession=f"'{p}'", **staff_measure_exprs(staff_df, p))
        for p in PROFESSIONS
    )
    return staff_df.selectExpr(*DISTRICT_KEYS, unpivot_expr).select(
        "profession", *DISTRICT_KEYS, *STAFF_MEASURES
    )


def geography(areas_df: DataFrame) -> DataFrame:
    """Select the area and central flag. A district may have multiple rows."""
    return areas_df.filter(totals.HAS_KEYS).select(
        *DISTRICT_KEYS,
        "merkez_ilce_mi",
        *aliased_columns(
            area=finite("yuzolcum"),
            central_flag=case_when("merkez_ilce_mi", CENTRAL_FLAGS),
        ),
    )


def deduplicate_district_areas(areas_df: DataFrame) -> DataFrame:
    """Keep the row with the largest area per district, breaking ties by highest central flag."""
    max_aggs = aliased_columns(largest="max(struct(area, central_flag))")
    return (
        geography(areas_df)
        .groupBy(JOIN_KEYS)
        .agg(*max_aggs)
        .select(*DISTRICT_KEYS, "largest.*")
    )


def left_join_district_tables(
    districts_df: DataFrame, right_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Left-join tables that have at most one row per district."""
    return reduce(
        lambda acc, df: acc.join(df, JOIN_KEYS, "left"), right_dfs, districts_df
    )


def build_district_features(tables: Tables) -> DataFrame:
    """Build the features shared by all professions, with one row per district geography row."""
    return _reorder_columns(_join_all_geography_rows(tables, ()))


def feature_tables(tables: Tables) -> tuple[DataFrame, Callable[[str], DataFrame]]:
    """Extend :func:`build_district_features` with workload and staff measures, joining only once.

    Returns the table for all professions and a function that builds a single profession's table,
    omitting the columns that do not apply to it.
    """
    districts_df = materialize(_join_all_geography_rows(tables, ALL_PROFESSIONS))

    def build_profession_table(profession: str) -> DataFrame:
        unused_ratios = (
            name for name in WORK_RATIOS if name not in PROFESSIONS[profession].features
        )
        return _unpivot_professions(districts_df, [profession]).drop(
            "profession", *unused_ratios
        )

    return _unpivot_professions(districts_df, ALL_PROFESSIONS), build_profession_table


def build_inputs_from_raw(
    tables: Tables,
    professions: Sequence[str] = ALL_PROFESSIONS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Build one row per district and profession with the target, features and ``also`` columns.

    Geography rows are deduplicated before the join to avoid comparing wide rows afterwards.
    """
    for name in professions:
        if PROFESSIONS[name].staff_columns["headcount"] not in tables["staff"].columns:
            raise ValueError(f"The register has no headcounts for {name}")
    right_dfs = [
        *_build_measure_tables(tables, professions),
        deduplicate_district_areas(tables["district_areas"]),
    ]
    districts_df = _with_ratios(
        left_join_district_tables(tables["staff"], right_dfs), DISTRICT_RATIOS
    )
    return _select_target_and_features(
        _unpivot_professions(districts_df, professions), professions, also
    )


def build_inputs_from_staff_measures(
    tables: Tables, staff_measures_df: DataFrame
) -> DataFrame:
    """Like :func:`build_inputs_from_raw`, with staff data in :func:`staff_by_profession` format."""
    right_dfs = [
        *_build_measure_tables(tables, ALL_PROFESSIONS),
        deduplicate_district_areas(tables["district_areas"]),
    ]
    work_exprs = {
        name: case_when("profession", {p: f"{p}_{name}" for p in PROFESSIONS})
        for name in totals.WORK_AMOUNTS
    }
    joined_df = with_columns(
        left_join_district_tables(staff_measures_df, right_dfs), **work_exprs
    )
    return _select_target_and_features(
        _with_ratios(joined_df, DISTRICT_RATIOS | WORK_RATIOS), PROFESSIONS, ()
    )


def build_inputs_from_feature_table(features_df: DataFrame) -> DataFrame:
    """Like :func:`build_inputs_from_raw`, from stored features. Non-finite values become null."""
    finite_exprs = {
        column: finite(column)
        for column, dtype in features_df.dtypes
        if dtype == "double"
    }
    order_by = "area DESC NULLS LAST, central_flag DESC NULLS LAST"
    cleaned_df = with_columns(features_df, **finite_exprs)
    deduplicated_df = top_n_per_group(
        cleaned_df, [*JOIN_KEYS, "profession"], order_by, 1
    )
    return _select_target_and_features(deduplicated_df, ALL_PROFESSIONS, also=())


def get_available_features(
    inputs_df: DataFrame, requested_features: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    """Return each profession's requested features found in ``inputs_df`` and log missing ones."""
    columns, features = set(inputs_df.columns), {}
    for profession, requested in requested_features.items():
        features[profession] = available = [
            feature for feature in requested if feature in columns
        ]
        log.info(
            "%s uses %d features: %s", profession, len(available), ", ".join(available)
        )
        if missing := [feature for feature in requested if feature not in columns]:
            log.warning("%s goes without the absent features %s", profession, missing)
    return features


def _build_measure_tables(
    tables: Tables, professions: Sequence[str]
) -> list[DataFrame]:
    measure_dfs = [
        totals.get_latest_adult_population(tables["population"]).drop("yil"),
        totals.count_inspections(tables["inspections"]),
    ]
    for measure in YEARLY_MEASURES:
        if measure in tables:
            measure_dfs.append(
                totals.aggregate_yearly_totals(
                    tables[measure], measure, measure == "farmland"
                )
            )
    if professions and "workload" in tables:
        measure_dfs.append(totals.pivot_work_totals(tables["workload"], professions))
    return measure_dfs


def _join_all_geography_rows(tables: Tables, professions: Sequence[str]) -> DataFrame:
    areas_df = geography(tables["district_areas"])
    jobs = [
        lambda: has_hot_key(areas_df, JOIN_KEYS),
        lambda: left_join_district_tables(
            tables["staff"], _build_measure_tables(tables, professions)
        ),
    ]
    is_skewed, districts_df = run_concurrently(areas_df.sparkSession, jobs)
    if is_skewed:
        joined_df = left_join_skewed(districts_df, areas_df, JOIN_KEYS)
    else:
        joined_df = districts_df.join(areas_df, JOIN_KEYS, "left")
    return _with_ratios(joined_df, DISTRICT_RATIOS)


def _ratio_exprs(
    df: DataFrame, ratios: Mapping[str, tuple[str, str]]
) -> dict[str, str]:
    """Build SQL for the ratios whose numerator and denominator both exist in ``df``."""
    columns = set(df.columns)

    def resolve_column(measure: str) -> str | None:
        candidates = [measure, *(f"{measure}_{year}" for year in reversed(YEARS))]
        return next((column for column in candidates if column in columns), None)

    operands = {
        name: tuple(map(resolve_column, measures)) for name, measures in ratios.items()
    }
    return {name: ratio(*pair) for name, pair in operands.items() if all(pair)}


def _with_ratios(df: DataFrame, ratios: Mapping[str, tuple[str, str]]) -> DataFrame:
    return df.select("*", *aliased_columns(**_ratio_exprs(df, ratios)))


def _unpivot_professions(
    districts_df: DataFrame, professions: Sequence[str]
) -> DataFrame:
    columns = set(districts_df.columns)
    available_measures = [
        measure
        for measure in STAFF_MEASURES
        if any(
            PROFESSIONS[name].staff_columns[measure] in columns for name in professions
        )
    ]

    def build_exprs(profession: str) -> dict[str, str]:
        work_columns = {name: f"{profession}_{name}" for name in totals.WORK_AMOUNTS}
        staff_exprs = staff_measure_exprs(districts_df, profession)
        return {
            "profession": f"'{profession}'",
            **{
                name: column
                for name, column in work_columns.items()
                if column in columns
            },
            **{measure: staff_exprs[measure] for measure in available_measures},
        }

    if len(professions) == 1:
        long_df = districts_df.select(
            "*", *aliased_columns(**build_exprs(*professions))
        )
    else:
        long_df = districts_df.selectExpr(
            "*", explode_structs(record(**build_exprs(name)) for name in professions)
        )
    ratios = {
        name: _if_feature(name, expr)
        for name, expr in _ratio_exprs(long_df, WORK_RATIOS).items()
    }
    return _reorder_columns(long_df.select("*", *aliased_columns(**ratios)))


def _if_feature(feature: str, expr: str) -> str:
    """Wrap ``expr`` so that it is null for professions that do not use the feature."""
    excluded = [
        name for name, spec in PROFESSIONS.items() if feature not in spec.features
    ]
    return f"if({is_in('profession', excluded)}, NULL, {expr})" if excluded else expr


def _reorder_columns(df: DataFrame) -> DataFrame:
    columns = set(df.columns)
    return df.selectExpr(
        *(c for c in ("profession", *FEATURE_TABLE_TYPES) if c in columns)
    )


def _select_target_and_features(
    df: DataFrame, professions: Sequence[str], also: Sequence[str]
) -> DataFrame:
    columns = set(df.columns)
    used = columns & {
        feature for name in professions for feature in PROFESSIONS[name].features
    }
    feature_exprs = (
        f"{_if_feature(f, f'double({f})')} AS {f}" for f in FEATURES if f in used
    )
    return df.selectExpr(
        "profession",
        *DISTRICT_KEYS,
        *also,
        "nvl(headcount, 0D) AS headcount",
        *feature_exprs,
    )
