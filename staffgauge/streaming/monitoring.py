"""Update staffing statuses and model quality metrics as estimates and result files arrive."""

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import DISTRICT_KEYS, LOGGED_MODELS
from staffgauge.functions.expressions import aliased_columns, record, with_columns
from staffgauge.functions.json_values import json_double, json_member
from staffgauge.functions.numbers import NULL_DOUBLE
from staffgauge.functions.ratings import assessment, status_counts
from staffgauge.operators.features import staff_by_profession
from staffgauge.operators.gaps import ESTIMATE_RECENCY_KEY, IS_VALID_NORM_ESTIMATE
from staffgauge.operators.residuals import (
    MODEL_KEYS,
    error_metric_aggregates,
    filter_valid_estimates,
)
from staffgauge.sources.run_files import (
    VERSION_ORDER,
    RunFiles,
    file_role_exprs,
    parse_files,
)
from staffgauge.sources.stored_table import StoredTable
from staffgauge.sources.tables import read_table, stream_table
from staffgauge.storage import resolve_output_folder
from staffgauge.streaming.runner import (
    TriggerSettings,
    for_each_batch,
    run_stream_to_table,
    deduplicate_stream,
    run,
    store_batch,
)


def stream_status_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Update each province's district counts by status in ``status_board`` after every batch.

    The ``district_statuses`` table contains every district, marked unclear until first scored.
    The staff table is read only once, on the first run.
    """
    keys = ["profession", *DISTRICT_KEYS]
    folder = resolve_output_folder(spark, output_dir, "stream")
    headcounts = StoredTable(spark, f"{folder}/headcounts")
    statuses = StoredTable(spark, f"{folder}/district_statuses", keys)
    board = StoredTable(spark, f"{folder}/status_board", ["profession", "il_kod"])
    if not headcounts.manifest():
        staff = staff_by_profession(read_table(spark, data_dir, "staff"))
        headcounts.write(
            staff.select(*keys, *aliased_columns(headcount="nvl(headcount, 0D)"))
        )

    def publish(districts: DataFrame, batch_id: int) -> None:
        rated = districts.select(
            *keys, "headcount", "prediction", *aliased_columns(**assessment())
        )
        store_batch(statuses, rated, batch_id)
        aggregates = aliased_columns(**status_counts(), net_gap="nvl(sum(gap), 0D)")
        board.write(statuses.read().groupBy(board.keys).agg(*aggregates), batch_id)

    if not board.manifest():
        publish(with_columns(headcounts.read(), prediction=NULL_DOUBLE), 0)
    estimates = stream_table(spark, data_dir, "estimates", pace.files_per_batch)
    # Aggregate before joining so each key contributes one row, however often it is scored.
    latest = aliased_columns(prediction=f"max({ESTIMATE_RECENCY_KEY}).predicted")
    current = (
        estimates.filter(IS_VALID_NORM_ESTIMATE)
        .groupBy(keys)
        .agg(*latest)
        .join(headcounts.read(), keys)
    )
    writer = for_each_batch(
        current, lambda rows, n: publish(rows, n + 1), statuses.path, "update"
    )
    run(pace, writer)
    return board.read()


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain cumulative error metrics per model, deduplicating estimates by ID."""
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'stream')}/model_metrics",
        MODEL_KEYS,
    )
    estimates = filter_valid_estimates(
        stream_table(spark, data_dir, "estimates", pace.files_per_batch)
    )
    metrics = error_metric_aggregates("num_samples", "mae", "rmse", "r2")
    estimates_by_model = deduplicate_stream(estimates, "estimate_id").groupBy(
        MODEL_KEYS
    )
    return run_stream_to_table(estimates_by_model.agg(*metrics), table, pace)


def stream_best_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Track the best model per study and profession, using the latest version of each file."""
    keys = ["study_id", "profession"]
    folder = resolve_output_folder(spark, output_dir, "stream")
    # A (study, profession) key with no valid files left has a null r2 and is deleted.
    table = StoredTable(spark, f"{folder}/best_models", keys, deletes="r2 IS NULL")
    files = RunFiles(stream_table(spark, data_dir, "run_files", pace.files_per_batch))
    r2 = json_double(json_member("document", "r2"))
    versions = with_columns(
        parse_files(files, "test_results"), **file_role_exprs(files), r2=r2
    )
    # The state for each key holds the latest version of each model's file.
    latest_by_model = {
        model: f"max_by(struct(r2, file_id), if(model_name = '{model}', {VERSION_ORDER}, NULL))"
        for model in LOGGED_MODELS
    }
    candidates = (
        record(
            r2=f"{model}.r2",
            favour=str(-index),
            name=f"'{model}'",
            file_id=f"{model}.file_id",
        )
        for index, model in enumerate(LOGGED_MODELS)
    )
    results = versions.groupBy(keys).agg(*aliased_columns(**latest_by_model))
    best_models = with_columns(
        results, best=f"greatest({', '.join(candidates)})"
    ).selectExpr(*keys, "best.name AS model_name", "best.r2", "best.file_id")
    return run_stream_to_table(best_models, table, pace)
