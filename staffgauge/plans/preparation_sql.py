"""DuckDB SQL reference queries for :mod:`staffgauge.plans.preparation`."""

from staffgauge.domain import HELD_OUT_PROVINCES
from staffgauge.plans.features_sql import (
    INPUT_CELLS,
    STAFF_NUMBERS,
    pivot_feature_cells,
)

# Each feature value before cleaning (raw), after imputation (filled) and after clipping (cleaned).
CLEANED_CELLS = f"""
WITH cells AS MATERIALIZED ({INPUT_CELLS}),
     medians AS (
         SELECT profession, feature, coalesce(quantile_cont(raw, 0.5), 0) AS fill_value
         FROM cells GROUP BY ALL
     ),
     filled_cells AS (
         SELECT *, coalesce(raw, fill_value) AS filled
         FROM cells JOIN medians USING (profession, feature)
     ),
     bounds AS (
         SELECT profession, feature,
                quantile_cont(filled, 0.01) AS clip_low, quantile_cont(filled, 0.99) AS clip_high
         FROM filled_cells
         WHERE contains(feature, '_per_') OR starts_with(feature, 'work_')
         GROUP BY ALL
     )
SELECT *, CASE WHEN filled < clip_low THEN clip_low
               WHEN filled > clip_high THEN clip_high
               ELSE filled END AS cleaned
FROM filled_cells LEFT JOIN bounds USING (profession, feature)
"""

IMPUTED_FEATURES = pivot_feature_cells(
    CLEANED_CELLS, "filled", "(count(*) - count(raw))::INT AS filled_count"
)

CLEAN_FEATURES = pivot_feature_cells(CLEANED_CELLS, "cleaned")

STANDARDIZED_FEATURES = pivot_feature_cells(
    f"""
    WITH marked AS MATERIALIZED (
        SELECT *, coalesce(il_adi IN {HELD_OUT_PROVINCES}, false) AS outside FROM ({CLEANED_CELLS})
    ), scales AS (
        SELECT profession, feature, avg(cleaned) AS centre,
               CASE WHEN min(cleaned) < max(cleaned) THEN stddev_pop(cleaned) END AS divisor
        FROM marked WHERE NOT outside GROUP BY ALL
    )
    FROM marked LEFT JOIN scales USING (profession, feature)
    """,
    "(cleaned - coalesce(centre, 0)) / coalesce(divisor, 1)",
    "bool_or(outside) AS held_out",
)

FEATURE_STATISTICS = f"""
SELECT profession, feature, count(*) AS districts, count(*) - count(raw) AS missing,
       fill_value, clip_low, clip_high,
       avg(cleaned) AS clean_mean, stddev_pop(cleaned) AS clean_deviation
FROM ({CLEANED_CELLS}) GROUP BY ALL
"""

DATASET_PROFILE = f"""
WITH counts AS (
    SELECT profession, count(*) AS districts, count(*) FILTER (headcount > 0) AS staffed,
           count(*) FILTER (headcount = 0 OR headcount IS NULL) AS unstaffed,
           count(*) - count(headcount) AS missing,
           ceil(districts / 5)::BIGINT AS test_rows,
           ceil((districts - test_rows) / 10)::BIGINT AS validation_rows
    FROM ({STAFF_NUMBERS}) GROUP BY profession
)
SELECT profession, districts, staffed, unstaffed, missing,
       districts - validation_rows - test_rows AS train_rows, validation_rows, test_rows
FROM counts
"""
