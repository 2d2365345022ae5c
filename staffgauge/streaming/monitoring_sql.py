"""DuckDB SQL for the expected final state of the :mod:`staffgauge.streaming.monitoring` tables."""

from staffgauge.plans.estimates_sql import REGRESSION_METRICS
from staffgauge.plans.reports_sql import GAP_TABLE
from staffgauge.plans.results_sql import BEST_MODEL_PER_PROFESSION, CURRENT_RUN_FILES

STATUS_BOARD = f"""
SELECT profession, il_kod,
       count(*) FILTER (status = 'dengede') AS balanced,
       count(*) FILTER (status = 'norm_eksigi') AS deficit,
       count(*) FILTER (status = 'norm_fazlasi') AS surplus,
       count(*) FILTER (status = 'belirsiz') AS unclear,
       coalesce(sum(gap), 0) AS net_gap
FROM ({GAP_TABLE}) GROUP BY ALL
"""

MODEL_METRICS = f"SELECT * EXCLUDE (mse, mape) FROM ({REGRESSION_METRICS})"

BEST_MODELS = f"""
SELECT study_id, profession, model_name, r2, file_id
FROM ({BEST_MODEL_PER_PROFESSION})
JOIN (FROM ({CURRENT_RUN_FILES}) WHERE kind = 'test_results')
    USING (study_id, profession, model_name)
"""
