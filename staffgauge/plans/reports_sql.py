"""DuckDB SQL equivalents of :mod:`staffgauge.plans.reports` with default arguments."""

from staffgauge.domain import PROFESSIONS
from staffgauge.plans.features_sql import (
    LATEST_ADULT_POPULATION,
    STAFF_NUMBERS,
    YEARLY_TOTALS,
)
from staffgauge.plans.preparation_sql import CLEANED_CELLS


def _status(headcount: str, prediction: str) -> str:
    return f"""CASE
        WHEN {prediction} IS NULL THEN 'belirsiz'
        WHEN abs({headcount} - {prediction}) / greatest({prediction}, 1) < 0.2::DOUBLE
            THEN 'dengede'
        WHEN {headcount} > {prediction} THEN 'norm_fazlasi'
        ELSE 'norm_eksigi' END"""


def _percent_sql(count: str) -> str:
    """Build SQL for a percentage, rounded half-even to one decimal using integer arithmetic."""
    tenths = f"(1000 * {count} // total)"
    twice_remainder = f"2 * (1000 * {count} % total)"
    return f"({tenths} + ({twice_remainder} + {tenths} % 2 > total)::INT) / 10 AS {count}_pct"


def _top_gaps_sql(status: str, direction: str) -> str:
    return f"""
    SELECT profession,
           row_number() OVER (
               PARTITION BY profession ORDER BY gap {direction}, il_kod, ilce_kod
           )::INT AS rank_no,
           il_kod, ilce_kod, il_adi, ilce_adi, headcount, norm, gap
    FROM ({GAP_TABLE}) WHERE status = '{status}' QUALIFY rank_no <= 10
    """


WORKLOAD_BASELINE_STATUS = f"""
WITH points AS (
    SELECT profession, headcount AS y, cleaned AS x
    FROM ({CLEANED_CELLS}) WHERE feature = 'work_count'
), lines AS (
    SELECT profession, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0 END AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM points GROUP BY profession
)
SELECT profession, count(*) AS districts, slope, intercept,
       count(*) FILTER (status = 'dengede') AS balanced,
       count(*) FILTER (status = 'norm_fazlasi') AS surplus,
       count(*) FILTER (status = 'norm_eksigi') AS deficit
FROM (
    SELECT *, {_status("y", "(intercept + slope * x)")} AS status
    FROM points JOIN lines USING (profession)
)
GROUP BY ALL
"""

GAP_TABLE = f"""
WITH latest AS (
    SELECT profession, il_kod, ilce_kod, predicted AS prediction
    FROM estimates WHERE isfinite(predicted)
    QUALIFY row_number() OVER (
        PARTITION BY profession, il_kod, ilce_kod ORDER BY scored_at DESC, estimate_id DESC
    ) = 1
), compared AS (
    SELECT profession, il_kod, ilce_kod, il_adi, ilce_adi, coalesce(headcount, 0) AS headcount,
           prediction,
           CASE WHEN prediction < 1 THEN 1 ELSE round_even(prediction, 0) END AS norm
    FROM ({STAFF_NUMBERS}) JOIN staff USING (il_kod, ilce_kod)
    LEFT JOIN latest USING (profession, il_kod, ilce_kod)
)
SELECT *, headcount - norm AS gap, {_status("headcount", "prediction")} AS status FROM compared
"""

_GAP_PIVOT_COLUMNS = ", ".join(
    f"max({field}) FILTER (profession = '{profession}') AS {profession}_{field}"
    for profession in PROFESSIONS
    for field in ("headcount", "norm", "gap", "status")
)

ANALYSIS_TABLE = f"""
WITH findings AS (SELECT il_kod, ilce_kod, {_GAP_PIVOT_COLUMNS} FROM ({GAP_TABLE}) GROUP BY ALL),
     areas AS (
         SELECT il_kod, ilce_kod, max(yuzolcum) AS area
         FROM district_areas WHERE isfinite(yuzolcum) GROUP BY ALL
     )
SELECT il_kod, ilce_kod, il_adi, ilce_adi, adults.population, area, total_2024 AS livestock_2024,
       findings.* EXCLUDE (il_kod, ilce_kod)
FROM staff
JOIN findings USING (il_kod, ilce_kod)
LEFT JOIN ({LATEST_ADULT_POPULATION}) adults USING (il_kod, ilce_kod)
LEFT JOIN areas USING (il_kod, ilce_kod)
LEFT JOIN (FROM ({YEARLY_TOTALS}) WHERE measure = 'livestock') USING (il_kod, ilce_kod)
"""

STATUS_SUMMARY = f"""
SELECT *, {", ".join(map(_percent_sql, ("balanced", "deficit", "surplus", "unclear")))}
FROM (
    SELECT line AS profession, count(*) AS total,
           count(*) FILTER (status = 'dengede') AS balanced,
           count(*) FILTER (status = 'norm_eksigi') AS deficit,
           count(*) FILTER (status = 'norm_fazlasi') AS surplus,
           count(*) FILTER (status = 'belirsiz') AS unclear
    FROM (SELECT unnest([profession, 'all']) AS line, status FROM ({GAP_TABLE})) GROUP BY line
)
"""

DISTRICT_PAGE = f"""
SELECT row_number() OVER (ORDER BY il_kod, ilce_kod) AS row_no, *, count(*) OVER () AS total_count
FROM ({ANALYSIS_TABLE}) WHERE veteriner_status = 'norm_eksigi' QUALIFY row_no BETWEEN 11 AND 60
"""

_SEARCH_PATTERN = "'[iIİı][lL][vVzZ]|^[çÇ][aA][lL]'"

DISTRICT_SEARCH = f"""
SELECT row_number() OVER (ORDER BY il_kod, ilce_kod) AS row_no, *, count(*) OVER () AS results_count
FROM ({ANALYSIS_TABLE})
WHERE regexp_matches(il_adi, {_SEARCH_PATTERN}) OR regexp_matches(ilce_adi, {_SEARCH_PATTERN})
QUALIFY row_no <= 20
"""

DISTRICT_LOOKUP = f"""
WITH found AS (
    SELECT ilce_kod, population, area, livestock_2024 FROM ({ANALYSIS_TABLE})
    WHERE lower(il_adi) = 'şovrant' AND lower(ilce_adi) = 'çörvek'
    ORDER BY il_kod, ilce_kod LIMIT 1
)
SELECT profession, il_kod, ilce_kod, il_adi, ilce_adi, population, area, livestock_2024,
       headcount, norm, gap, status,
       CASE status WHEN 'dengede' THEN 'Personel sayısı ideal seviyede'
                   WHEN 'norm_eksigi' THEN 'Personel eksikliği var'
                   WHEN 'norm_fazlasi' THEN 'Personel fazlalığı var'
                   ELSE 'Durum belirsiz' END AS status_description
FROM ({GAP_TABLE}) JOIN found USING (ilce_kod)
"""

TOP_DEFICITS = _top_gaps_sql("norm_eksigi", "ASC")
TOP_SURPLUSES = _top_gaps_sql("norm_fazlasi", "DESC")

PROVINCE_GAP_LEADERS = f"""
WITH totals AS (
    SELECT if(status = 'norm_fazlasi', 'surplus', 'deficit') AS side, il_kod,
           sum(abs(gap)) AS staff_total, count(*) AS cases
    FROM ({GAP_TABLE}) WHERE status IN ('norm_fazlasi', 'norm_eksigi') GROUP BY ALL
), spellings AS (
    SELECT il_kod, il_adi FROM staff WHERE il_adi IS NOT NULL GROUP BY il_kod, il_adi
    QUALIFY row_number() OVER (PARTITION BY il_kod ORDER BY count(*) DESC, il_adi) = 1
)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY staff_total DESC, il_kod)::INT rank_no,
       il_kod, il_adi, staff_total, cases
FROM totals LEFT JOIN spellings USING (il_kod) QUALIFY rank_no <= 10
"""

DASHBOARD_ROWS = f"""
WITH shown AS (
    SELECT profession,
           CASE profession WHEN 'veteriner' THEN 'Veteriner Hekim'
                           WHEN 'gida' THEN 'Gıda Mühendisi'
                           ELSE 'Ziraat Mühendisi' END AS profession_label,
           il_kod, ilce_kod,
           if(il_adi != '', il_adi, 'Bilinmiyor') AS il_adi,
           if(ilce_adi != '', ilce_adi, 'Bilinmiyor') AS ilce_adi,
           round(headcount, 1) AS headcount, coalesce(norm, 0) AS norm,
           coalesce(round(gap, 1), 0) AS gap,
           CASE status WHEN 'norm_fazlasi' THEN 'Fazla' WHEN 'norm_eksigi' THEN 'Eksik'
                       WHEN 'dengede' THEN 'Dengede' ELSE 'Belirsiz' END AS status_label
    FROM ({GAP_TABLE})
    SEMI JOIN (FROM ({STAFF_NUMBERS}) WHERE headcount IS NOT NULL) USING (profession, ilce_kod)
)
SELECT row_number() OVER (
           ORDER BY gap DESC, il_kod, ilce_kod, list_position({list(PROFESSIONS)}, profession)
       ) AS row_no, *
FROM shown
"""

DASHBOARD_POINTS = f"""
SELECT profession,
       row_number() OVER (PARTITION BY profession ORDER BY gap DESC, il_kod, ilce_kod)::INT rank_no,
       il_kod, ilce_kod, concat(il_adi, '-', ilce_adi) AS place_label,
       round_even(prediction, 2) AS x, headcount AS y, gap
FROM ({GAP_TABLE}) WHERE gap IS NOT NULL QUALIFY rank_no <= 30
"""
