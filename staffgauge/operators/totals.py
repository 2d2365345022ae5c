"""Aggregate raw tables to one row per district. The streaming jobs use the same aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staffgauge.domain import DISTRICT_KEYS, JOIN_KEYS, PROFESSIONS, YEARS
from staffgauge.functions.expressions import aliased_columns, is_in
from staffgauge.functions.numbers import finite, row_mean, relative_change, total

HAS_KEYS = "il_kod IS NOT NULL AND ilce_kod IS NOT NULL"
IS_VALID_WORKLOAD = f"{HAS_KEYS} AND {is_in('profession', PROFESSIONS)}"

# Labels of adult age groups contain this word (Turkish for "yes").
ADULT_FLAG = "Evet"

# Maps each output total to its source column in the workload table.
WORK_AMOUNTS = {"work_count": "islem_adeti", "work_duration": "islem_suresi"}

# A trend is the relative change from the first base year present in the source to TREND_YEAR.
TREND_BASE_YEARS = YEARS[:2]
TREND_YEAR = YEARS[-1]


def get_latest_adult_population(population: DataFrame) -> DataFrame:
    """Return each district's latest non-missing adult count, taking the largest within a year."""
    adult_counts = population.filter(
        f"{HAS_KEYS} AND contains(gorunum_ad, '{ADULT_FLAG}')"
        " AND deger IS NOT NULL AND NOT isnan(deger)"
    )
    latest = adult_counts.groupBy(JOIN_KEYS).agg(
        *aliased_columns(latest="max(struct(yil, deger))")
    )
    return latest.select(
        *DISTRICT_KEYS,
        *aliased_columns(yil="latest.yil", population=finite("latest.deger")),
    )


def aggregate_yearly_totals(
    df: DataFrame, prefix: str, with_trend: bool = False
) -> DataFrame:
    """Sum each year column in ``df`` into ``<prefix>_<year>``, with their mean and optional trend.

    NaN values are skipped like nulls. Any result that depends on an infinite value is null.
    """
    years = [year for year in YEARS if f"y{year}" in df.columns]
    valid_rows = df.filter(HAS_KEYS)
    if not years:
        return valid_rows.select(JOIN_KEYS).distinct()
    sum_exprs = {f"y{year}": total(f"nanvl(y{year}, 0D)") for year in years}
    totals = valid_rows.groupBy(JOIN_KEYS).agg(*aliased_columns(**sum_exprs))
    output_exprs = {f"{prefix}_{year}": f"y{year}" for year in years}
    output_exprs[f"{prefix}_mean"] = row_mean(list(output_exprs.values()))
    if with_trend:
        output_exprs[f"{prefix}_trend"] = _trend(years)
    return totals.select(
        *DISTRICT_KEYS,
        *aliased_columns(**{name: finite(expr) for name, expr in output_exprs.items()}),
    )


def aggregate_delivered_yearly_totals(records: DataFrame) -> DataFrame:
    """Compute the latest total, mean and trend per delivery and district over the ``header`` years."""
    # A year's total is null if and only if the file has no column for that year.
    sum_exprs = {
        f"y{y}": f"sum(if(array_contains(header, 'y{y}'), nvl(y{y}, 0D), NULL))"
        for y in YEARS
    }
    totals = records.groupBy("delivery_id", *DISTRICT_KEYS).agg(
        *aliased_columns(records="count(*)", **sum_exprs)
    )
    years_desc = YEARS[::-1]
    non_null_totals = f"array_compact(array({', '.join(sum_exprs)}))"
    base_total = f"coalesce({', '.join(f'y{year}' for year in TREND_BASE_YEARS)})"
    summary_columns = aliased_columns(
        newest_year=f"coalesce({', '.join(f'nvl2(y{y}, {y}, NULL)' for y in years_desc)})",
        newest_total=f"coalesce({', '.join(f'y{year}' for year in years_desc)})",
        mean_total=f"try_divide(aggregate({non_null_totals}, 0D, (a, b) -> a + b), size({non_null_totals}))",
        trend=relative_change(base_total, f"y{TREND_YEAR}"),
    )
    return totals.select("delivery_id", *DISTRICT_KEYS, "records", *summary_columns)


def count_inspections(inspections: DataFrame) -> DataFrame:
    """Return the total number of inspections per district."""
    valid_rows = inspections.filter(HAS_KEYS)
    totals = valid_rows.groupBy(JOIN_KEYS).agg(
        *aliased_columns(inspections=total("denetim_sayisi"))
    )
    return totals.select(*DISTRICT_KEYS, "inspections")


def work_totals(
    workload: DataFrame, by: Sequence[str] = DISTRICT_KEYS, **extra_aggs: str
) -> DataFrame:
    """Sum work items and hours per profession and ``by``, appending any ``extra_aggs``.

    Partial aggregation limits the effect of skew: even a district with a large share of the rows
    sends only one row per input partition and profession into the shuffle.
    """
    sum_exprs = {name: total(column) for name, column in WORK_AMOUNTS.items()}
    return (
        workload.filter(IS_VALID_WORKLOAD)
        .groupBy("profession", *by)
        .agg(*aliased_columns(**sum_exprs, **extra_aggs))
    )


def pivot_work_totals(workload: DataFrame, professions: Sequence[str]) -> DataFrame:
    """Return :func:`work_totals` pivoted into ``<profession>_<total>`` columns.

    Totals are null where a profession has no rows. The result is grouped by district only, so it
    joins to the other totals without another shuffle.
    """
    sum_exprs = {
        f"{profession}_{name}": f"sum(if(profession = '{profession}', nvl({column}, 0), NULL))"
        for profession in professions
        for name, column in WORK_AMOUNTS.items()
    }
    valid_rows = workload.filter(f"{HAS_KEYS} AND {is_in('profession', professions)}")
    return valid_rows.groupBy(JOIN_KEYS).agg(*aliased_columns(**sum_exprs))


def _trend(years: Sequence[int]) -> str:
    base_years = [year for year in TREND_BASE_YEARS if year in years]
    if not base_years or TREND_YEAR not in years:
        return "0D"
    return relative_change(f"y{base_years[0]}", f"y{TREND_YEAR}")
