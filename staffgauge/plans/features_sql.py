"""DuckDB SQL reference queries for :mod:`staffgauge.plans.features`."""

from staffgauge.domain import FEATURES

PROFESSION_LIST = "('veteriner', 'gida', 'ziraat')"
HAS_KEYS = "il_kod IS NOT NULL AND ilce_kod IS NOT NULL"


def finite(expr: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with NULL."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _safe_divide(numerator: str, denominator: str) -> str:
    return finite(f"{numerator} / nullif({denominator}, 0)")


def _parse_number(column: str) -> str:
    normalized = f"trim(replace({column}, ',', '.'), ' ')"
    pattern = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
    value = finite(f"try_cast({normalized} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({normalized}, {pattern}) THEN {value} END"


def _year_sums(*years: int) -> str:
    return ", ".join(
        f"coalesce(sum(y{y}) FILTER (NOT isnan(y{y})), 0) AS t{y}" for y in years
    )


STAFF_NUMBERS = f"""
SELECT 'veteriner' AS profession, il_kod, ilce_kod,
       {_parse_number("veteriner_hekim")} AS headcount,
       {_parse_number("veteriner_hekim_yas_ortalam")} AS staff_age,
       {_parse_number("veteriner_hekim_yas_verimi")} AS staff_efficiency
FROM staff
UNION ALL
SELECT 'gida', il_kod, ilce_kod, {_parse_number("gida_muhendisi")},
       {_parse_number("gida_muhendisi_yas_ortalam")}, {_parse_number("gida_muhendisi_verimi")}
FROM staff
UNION ALL
SELECT 'ziraat', il_kod, ilce_kod, {_parse_number("ziraat_muhendisi")},
       {_parse_number("ziraat_muhendisi_yas_ortalam")}, {_parse_number("ziraat_muhendisi_yas_verimi")}
FROM staff
"""

LATEST_ADULT_POPULATION = f"""
SELECT il_kod, ilce_kod, yil, {finite("deger")} AS population
FROM population
WHERE {HAS_KEYS} AND gorunum_ad LIKE '%Evet%' AND NOT isnan(deger)
QUALIFY row_number() OVER (
    PARTITION BY il_kod, ilce_kod ORDER BY yil DESC NULLS LAST, deger DESC
) = 1
"""

YEARLY_TOTALS = f"""
WITH sums AS (
    SELECT 'farmland' AS measure, il_kod, ilce_kod, 5 AS years, {_year_sums(*range(2020, 2025))}
    FROM farmland GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'livestock' AS measure, il_kod, ilce_kod, 5 AS years, {_year_sums(*range(2020, 2025))}
    FROM livestock GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'production' AS measure, il_kod, ilce_kod, 4 AS years, {_year_sums(*range(2021, 2025))}
    FROM production GROUP BY ALL
)
SELECT measure, il_kod, ilce_kod,
       {", ".join(f"{finite(f't{year}')} AS total_{year}" for year in range(2020, 2025))},
       {finite("(coalesce(t2020, 0) + t2021 + t2022 + t2023 + t2024) / years")} AS total_mean,
       CASE WHEN measure != 'farmland' THEN NULL
            WHEN t2020 = 0 THEN 0
            ELSE {finite("(t2024 - t2020) / t2020")} END AS trend
FROM sums
WHERE {HAS_KEYS}
"""

INSPECTION_TOTALS = f"""
SELECT il_kod, ilce_kod, coalesce(sum(denetim_sayisi), 0)::BIGINT AS inspections
FROM inspections WHERE {HAS_KEYS} GROUP BY ALL
"""

WORKLOAD_TOTALS = f"""
SELECT profession, il_kod, ilce_kod,
       coalesce(sum(islem_adeti), 0)::BIGINT AS work_count,
       coalesce(sum(islem_suresi), 0)::BIGINT AS work_duration,
       count(*) AS entries
FROM workload WHERE {HAS_KEYS} AND profession IN {PROFESSION_LIST} GROUP BY ALL
"""

DISTRICT_BASE = f"""
WITH yearly AS ({YEARLY_TOTALS}),
     adults AS ({LATEST_ADULT_POPULATION}),
     inspected AS ({INSPECTION_TOTALS}),
     areas AS (SELECT *, {finite("yuzolcum")} AS area FROM district_areas)
SELECT il_kod, ilce_kod, il_adi, ilce_adi, area, merkez_ilce_mi,
       CASE merkez_ilce_mi WHEN 'E' THEN 1 WHEN 'H' THEN 0 END AS central_flag,
       adults.population, {_safe_divide("adults.population", "area")} AS population_density,
       {", ".join(f"l.total_{year} AS livestock_{year}" for year in range(2020, 2025))},
       l.total_mean AS livestock_mean,
       {_safe_divide("l.total_2024", "adults.population")} AS livestock_per_population,
       {_safe_divide("l.total_2024", "area")} AS livestock_per_area,
       {", ".join(f"f.total_{year} AS farmland_{year}" for year in range(2020, 2025))},
       f.total_mean AS farmland_mean, f.trend AS farmland_trend,
       {_safe_divide("f.total_2024", "area")} AS farmland_per_area,
       {", ".join(f"p.total_{year} AS production_{year}" for year in range(2021, 2025))},
       p.total_mean AS production_mean, inspected.inspections,
       {_safe_divide("inspected.inspections", "adults.population")} AS inspections_per_population,
       {_safe_divide("inspected.inspections", "l.total_2024")} AS inspections_per_livestock
FROM staff
LEFT JOIN areas USING (il_kod, ilce_kod)
LEFT JOIN adults USING (il_kod, ilce_kod)
LEFT JOIN inspected USING (il_kod, ilce_kod)
LEFT JOIN (FROM yearly WHERE measure = 'livestock') l USING (il_kod, ilce_kod)
LEFT JOIN (FROM yearly WHERE measure = 'farmland') f USING (il_kod, ilce_kod)
LEFT JOIN (FROM yearly WHERE measure = 'production') p USING (il_kod, ilce_kod)
"""

FEATURE_TABLES = f"""
SELECT profession, base.*, work_count, work_duration,
       {_safe_divide("work_count", "base.population")} AS work_per_population,
       {_safe_divide("work_count", "livestock_2024")} AS work_per_livestock,
       {_safe_divide("work_count", "area")} AS work_per_area,
       CASE WHEN profession = 'ziraat' THEN {_safe_divide("work_count", "farmland_2024")} END
           AS work_per_farmland,
       CASE WHEN profession != 'veteriner' THEN {_safe_divide("work_count", "production_2024")} END
           AS work_per_production,
       headcount, staff_age, staff_efficiency
FROM ({DISTRICT_BASE}) base
JOIN ({STAFF_NUMBERS}) USING (il_kod, ilce_kod)
LEFT JOIN ({WORKLOAD_TOTALS}) USING (profession, il_kod, ilce_kod)
"""

LOADED_FOOD_FEATURES = f"""
SELECT * EXCLUDE (profession, work_per_farmland)
         REPLACE (nullif(il_adi, '') AS il_adi, nullif(ilce_adi, '') AS ilce_adi,
                  nullif(merkez_ilce_mi, '') AS merkez_ilce_mi)
FROM ({FEATURE_TABLES}) WHERE profession = 'gida'
"""

# Long format: one row per profession, district and feature used by that profession.
INPUT_CELLS = f"""
WITH chosen AS (
    FROM ({FEATURE_TABLES})
    QUALIFY row_number() OVER (
        PARTITION BY profession, ilce_kod
        ORDER BY area DESC NULLS LAST, central_flag DESC NULLS LAST
    ) = 1
), every_cell AS (
    SELECT profession, il_kod, ilce_kod, il_adi, coalesce(headcount, 0) AS headcount,
           unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS raw
    FROM chosen
)
FROM every_cell
WHERE CASE WHEN feature LIKE '%production%' THEN profession != 'veteriner'
           WHEN feature = 'work_per_farmland' THEN profession = 'ziraat'
           WHEN feature = 'staff_efficiency' THEN profession = 'gida'
           ELSE true END
"""


def pivot_feature_cells(cells_query: str, value_expr: str, *aggregates: str) -> str:
    """Return SQL that pivots rows like :data:`INPUT_CELLS` to one per profession and district."""
    columns = [
        f"max({value_expr}) FILTER (feature = '{name}') AS {name}" for name in FEATURES
    ]
    return f"""
    SELECT profession, il_kod, ilce_kod, headcount, {", ".join([*columns, *aggregates])}
    FROM ({cells_query}) GROUP BY profession, il_kod, ilce_kod, headcount
    """


MODEL_INPUTS = pivot_feature_cells(INPUT_CELLS, "raw")

_AUDITED_TABLES = "district_areas population farmland production livestock inspections workload".split()

SOURCE_KEY_AUDIT = " UNION ALL ".join(f"""(
    WITH unknown AS (FROM {table} ANTI JOIN staff USING (il_kod, ilce_kod) WHERE {HAS_KEYS}),
         per_district AS (
             SELECT count(t.ilce_kod) AS n
             FROM staff s LEFT JOIN {table} t ON s.il_kod = t.il_kod AND s.ilce_kod = t.ilce_kod
             GROUP BY s.ilce_kod
         )
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table} WHERE NOT ({HAS_KEYS})) AS null_key_rows,
           (SELECT count(*) FROM unknown) AS unknown_rows,
           (SELECT count(*) FROM unknown SEMI JOIN staff USING (ilce_kod)) AS wrong_province_rows,
           sum(n)::BIGINT AS matched_rows,
           count(*) FILTER (n > 0) AS districts_covered,
           count(*) FILTER (n = 0) AS districts_missing,
           count(*) FILTER (n > 1) AS districts_repeated,
           max(n) AS max_rows_per_district
    FROM per_district
    )""" for table in _AUDITED_TABLES)
