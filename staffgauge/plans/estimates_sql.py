"""DuckDB SQL reference queries for :mod:`staffgauge.plans.estimates`."""

_MODEL_KEYS = "profession, model_name, model_version"

_VALID_ESTIMATES = """(
    SELECT DISTINCT ON (estimate_id) *, observed - predicted AS e
    FROM estimates WHERE isfinite(observed) AND isfinite(predicted)
)"""

_R2 = "CASE WHEN count(DISTINCT observed) = 1 THEN 0 ELSE 1 - avg(e * e) / var_pop(observed) END"

REGRESSION_METRICS = f"""
SELECT {_MODEL_KEYS}, count(*) AS num_samples, avg(abs(e)) AS mae, avg(e * e) AS mse,
       sqrt(avg(e * e)) AS rmse, {_R2} AS r2,
       coalesce(100 * avg(abs(e / nullif(observed, 0))), 0) AS mape
FROM {_VALID_ESTIMATES} GROUP BY ALL
"""

METRICS_BY_PROVINCE = f"""
SELECT {_MODEL_KEYS}, il_kod, count(*) AS num_samples, avg(abs(e)) AS mae, {_R2} AS r2
FROM {_VALID_ESTIMATES} WHERE il_kod IS NOT NULL GROUP BY ALL
"""

RESIDUAL_HISTOGRAM = f"""
WITH ranges AS (
    SELECT {_MODEL_KEYS}, avg(e) AS mean_residual,
           min(e) - (min(e) = max(e))::INT / 2 AS lo, max(e) + (min(e) = max(e))::INT / 2 AS hi
    FROM {_VALID_ESTIMATES} GROUP BY ALL
), counts AS (
    SELECT {_MODEL_KEYS}, least(1 + floor(30 * (e - lo) / (hi - lo)), 30)::INT AS bin_no, count(*) AS n
    FROM {_VALID_ESTIMATES} JOIN ranges USING ({_MODEL_KEYS}) GROUP BY ALL
)
SELECT {_MODEL_KEYS}, bin_no,
       lo + (bin_no - 1) * (hi - lo) / 30 AS bin_low, lo + bin_no * (hi - lo) / 30 AS bin_high,
       coalesce(n, 0) AS estimates, mean_residual
FROM (SELECT *, unnest(range(1, 31))::INT AS bin_no FROM ranges)
LEFT JOIN counts USING ({_MODEL_KEYS}, bin_no)
"""

SCORED_MODEL_COMPARISON = f"""
WITH judged AS (
    SELECT {_MODEL_KEYS}, {_R2} AS r2, count(*) AS n, count(*) FILTER (near) AS balanced,
           count(*) FILTER (NOT near AND observed > predicted) AS surplus,
           count(*) FILTER (NOT near AND observed <= predicted) AS deficit
    FROM (SELECT *, abs(e) / greatest(predicted, 1) < 0.2::DOUBLE AS near FROM {_VALID_ESTIMATES})
    GROUP BY ALL
)
SELECT * EXCLUDE (n), 100 * balanced / n AS balanced_pct, 100 * surplus / n AS surplus_pct,
       100 * deficit / n AS deficit_pct,
       row_number() OVER (
           PARTITION BY profession, model_version
           ORDER BY r2 DESC, list_position(['mlp', 'resnet', 'attention'], model_name) NULLS LAST,
                    model_name
       ) = 1 AS is_best
FROM judged
"""

LABELLED_POINTS = """
SELECT DISTINCT ON (estimate_id) estimate_id, profession,
       string_split(place_label || '-', '-')[1] AS province,
       string_split(place_label || '-', '-')[2] AS district,
       CASE WHEN isfinite(observed) AND isfinite(predicted) THEN observed - predicted END
           AS difference,
       CASE WHEN difference > 0.5 THEN 'norm_fazlasi'
            WHEN difference < -0.5 THEN 'norm_eksigi'
            WHEN difference IS NULL THEN 'belirsiz'
            ELSE 'dengede' END AS status
FROM estimates
"""
