"""DuckDB SQL equivalents of :mod:`staffgauge.plans.results`."""

_RUN_FILE_PATTERN = (
    "'^(veteriner|gida|ziraat)_(mlp|resnet|attention)_(test_results|history)[.]json$'"
)
_RUN_KEYS = "study_id, profession, model_name"
_CURVE_FIELDS = ("train_loss", "val_loss", "val_mae", "val_r2", "lr")


def _json_number_sql(json_expr: str, kind: str = "DOUBLE") -> str:
    double_expr = f"try_cast(({json_expr})::VARCHAR AS DOUBLE)"
    return (
        f"try_cast(CASE WHEN isfinite({double_expr}) THEN {double_expr} END AS {kind})"
    )


def _fields(json_expr: str, *names: str, kind: str = "DOUBLE") -> str:
    return ", ".join(
        f"{_json_number_sql(f'{json_expr} -> {name!r}', kind)} AS {name}"
        for name in names
    )


def _json_string_sql(json_expr: str) -> str:
    return (
        f"CASE WHEN json_type({json_expr}) = 'VARCHAR' THEN ({json_expr}) ->> '$' END"
    )


def _status_count_sql(status: str) -> str:
    json_expr = f"doc -> '$.classification_counts.{status}'"
    return f"coalesce({_json_number_sql(json_expr, 'BIGINT')}, 0)"


def _r2_band_sql(r2: str) -> str:
    return f"""CASE WHEN {r2} >= 0.9::DOUBLE THEN 'excellent' WHEN {r2} >= 0.7::DOUBLE THEN 'good'
                    WHEN {r2} >= 0.5::DOUBLE THEN 'moderate' ELSE 'poor' END"""


_DOCUMENTS = f"""
WITH recognized AS (
    SELECT *, nullif(regexp_extract(file_name, {_RUN_FILE_PATTERN}, 1), '') AS profession,
           nullif(regexp_extract(file_name, {_RUN_FILE_PATTERN}, 2), '') AS model_name,
           CASE file_name WHEN 'augmentation_runs.json' THEN 'augmentation'
                          WHEN 'external_test_results.json' THEN 'external'
                          ELSE regexp_extract(file_name, {_RUN_FILE_PATTERN}, 3) END AS kind,
           try_cast(json_text AS JSON) AS doc
    FROM run_files
)
SELECT study_id, file_name, kind, profession, model_name,
       count(*) OVER (PARTITION BY study_id, file_name) AS versions, file_id,
       coalesce(json_type(doc) = if(kind = 'augmentation', 'ARRAY', 'OBJECT'), false) AS readable,
       doc
FROM recognized WHERE kind != ''
QUALIFY row_number() OVER (
    PARTITION BY study_id, file_name ORDER BY written_at DESC, file_id DESC
) = 1
"""


def _readable_documents_sql(kind: str) -> str:
    return f"(FROM ({_DOCUMENTS}) WHERE readable AND kind = '{kind}')"


CURRENT_RUN_FILES = f"SELECT * EXCLUDE (doc) FROM ({_DOCUMENTS})"

RUN_RESULTS = f"""
SELECT {_RUN_KEYS}, {_fields("doc", "mae", "rmse", "r2", "mape")},
       {_fields("doc", "num_samples", kind="BIGINT")}, {_status_count_sql("norm_fazlasi")} AS surplus,
       {_status_count_sql("norm_eksigi")} AS deficit, {_status_count_sql("dengede")} AS balanced, {_r2_band_sql("r2")} AS r2_band
FROM {_readable_documents_sql("test_results")}
"""

BEST_MODEL_PER_PROFESSION = f"""
SELECT {_RUN_KEYS}, r2, mae, count(*) OVER (PARTITION BY study_id, profession) AS candidates
FROM ({RUN_RESULTS}) WHERE r2 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY study_id, profession
    ORDER BY r2 DESC, list_position(['mlp', 'resnet', 'attention'], model_name)
) = 1
"""

BEST_METRICS = f"""
SELECT study_id, count(*) AS runs, coalesce(max(r2) FILTER (r2 > 0), 0) AS best_r2,
       min(mae) AS best_mae
FROM ({RUN_RESULTS}) GROUP BY ALL
"""

METRIC_MATRIX = f"""
SELECT study_id, line AS profession, metric,
       coalesce(max(cell) FILTER (model_name = 'mlp'), 0) AS mlp,
       coalesce(max(cell) FILTER (model_name = 'resnet'), 0) AS resnet,
       coalesce(max(cell) FILTER (model_name = 'attention'), 0) AS attention
FROM (
    SELECT *, CASE WHEN profession = line THEN if(metric = 'r2', r2, mae) END AS cell
    FROM (
        SELECT *, unnest(['r2', 'mae']) AS metric
        FROM (SELECT *, unnest(['veteriner', 'gida', 'ziraat']) AS line FROM ({RUN_RESULTS}))
    )
)
GROUP BY study_id, line, metric
"""

TRAINING_CURVES = f"""
WITH elements AS (
    SELECT {_RUN_KEYS},
           unnest(generate_series(1, greatest(
               {", ".join(f"json_array_length(doc, '$.{curve}')" for curve in _CURVE_FIELDS)}
           )::BIGINT))::INT AS epoch,
           {", ".join(f"unnest(json_extract(doc, '$.{c}[*]')) AS {c}" for c in _CURVE_FIELDS)}
    FROM {_readable_documents_sql("history")}
), epochs AS (
    SELECT {_RUN_KEYS}, epoch, {", ".join(f"{_json_number_sql(curve)} AS {curve}" for curve in _CURVE_FIELDS)}
    FROM elements
), lowest AS (
    SELECT *, min(val_loss) OVER (PARTITION BY {_RUN_KEYS} ORDER BY epoch) AS best_val_loss FROM epochs
)
SELECT *, best_val_loss IS DISTINCT FROM
              lag(best_val_loss) OVER (PARTITION BY {_RUN_KEYS} ORDER BY epoch) AS improved
FROM lowest
"""

EARLY_STOP_POINTS = f"""
WITH lengths AS (
    SELECT {_RUN_KEYS}, json_array_length(doc, '$.val_loss')::INT AS epochs_logged
    FROM {_readable_documents_sql("history")}
), epochs AS (
    SELECT *, max(epoch) FILTER (improved) OVER (PARTITION BY {_RUN_KEYS} ORDER BY epoch) AS best_epoch
    FROM ({TRAINING_CURVES}) JOIN lengths USING ({_RUN_KEYS}) WHERE epoch <= epochs_logged
)
SELECT {_RUN_KEYS}, epochs_logged, epoch AS stop_epoch,
       epoch - coalesce(best_epoch, 0) = 15 AS stopped_early, best_epoch, best_val_loss
FROM epochs WHERE stopped_early OR epoch = epochs_logged
QUALIFY row_number() OVER (PARTITION BY {_RUN_KEYS} ORDER BY epoch) = 1
"""

_AUGMENTATION_RUNS = f"""
SELECT study_id, run_no, {_json_string_sql("run -> 'profession'")} AS profession,
       {_json_string_sql("run -> 'augmentation'")} AS augmentation,
       {_fields("run", "train_size", "epochs", kind="BIGINT")},
       {_fields("run", "r2", "mae", "rmse")}
FROM (
    SELECT study_id, unnest(json_extract(doc, '$[*]')) AS run,
           generate_subscripts(json_extract(doc, '$[*]'), 1)::INT AS run_no
    FROM {_readable_documents_sql("augmentation")}
)
WHERE profession IS NOT NULL
"""

AUGMENTATION_LIFT = f"""
WITH runs AS ({_AUGMENTATION_RUNS}),
     baselines AS (
         SELECT study_id, profession, r2 AS baseline_r2 FROM runs WHERE augmentation = 'none'
         QUALIFY row_number() OVER (PARTITION BY study_id, profession ORDER BY run_no) = 1
     )
SELECT study_id, run_no, profession, augmentation, train_size, r2, baseline_r2,
       r2 - baseline_r2 AS r2_lift, 100 * r2_lift / nullif(baseline_r2, 0) AS lift_pct
FROM runs LEFT JOIN baselines USING (study_id, profession)
"""

AUGMENTATION_SUMMARY = f"""
SELECT *, 100 * (best.r2 - baseline.r2) / nullif(baseline.r2, 0) AS improvement_pct
FROM (
    SELECT study_id, profession,
           first(run ORDER BY run_no) FILTER (augmentation = 'none') AS baseline,
           first(run ORDER BY r2 DESC, run_no) FILTER (r2 IS NOT NULL) AS best,
           list(run ORDER BY run_no) AS all_runs
    FROM (
        SELECT *, struct_pack(run_no, augmentation, train_size, r2) AS run
        FROM ({_AUGMENTATION_RUNS})
    )
    GROUP BY study_id, profession
)
"""

GENERALIZATION_GAP = f"""
WITH entries AS (
    SELECT *, doc -> method -> profession AS entry
    FROM (
        SELECT study_id, doc, method, unnest(['veteriner', 'gida', 'ziraat']) AS profession
        FROM (
            SELECT *, unnest(['province_based', 'holdout']) AS method FROM {_readable_documents_sql("external")}
        )
    )
)
SELECT study_id, method, profession,
       {_fields("entry", "internal_r2", "external_r2", "internal_mae", "external_mae")},
       external_r2 - internal_r2 AS r2_gap,
       {_r2_band_sql("internal_r2")} AS internal_band, {_r2_band_sql("external_r2")} AS external_band
FROM entries WHERE json_type(entry) = 'OBJECT'
"""

ALL_RUNS = f"""
SELECT study_id, 'test_results' AS kind, profession, model_name AS variant_name, 0 AS run_no,
       r2, mae, rmse, mape, num_samples
FROM ({RUN_RESULTS})
UNION ALL BY NAME
SELECT study_id, 'augmentation' AS kind, profession, augmentation AS variant_name, run_no,
       r2, mae, rmse, train_size, epochs
FROM ({_AUGMENTATION_RUNS})
UNION ALL BY NAME
SELECT study_id, 'external' AS kind, profession, method AS variant_name, 0 AS run_no,
       external_r2 AS r2, external_mae AS mae, internal_r2
FROM ({GENERALIZATION_GAP})
"""
