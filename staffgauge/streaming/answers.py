"""Score planners' norm requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import ALL_PROFESSIONS
from staffgauge.models.fitting import Run
from staffgauge.models.norm_model import NormModel, load_model
from staffgauge.models.scoring import score_requests
from staffgauge.plans.training import fit_linear_norms, load_models
from staffgauge.sources.stored_table import StoredTable
from staffgauge.sources.tables import stream_table
from staffgauge.storage import resolve_output_folder
from staffgauge.streaming.runner import (
    TriggerSettings,
    run_stream_to_table,
    deduplicate_stream,
)


def stream_requested_norms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    model_dir: str | None = None,
    family: str = "ridge",
) -> DataFrame:
    """Score each request exactly once, marking it ``rejected`` if its profession has no model.

    Without ``model_dir``, the first run fits the linear norm models and later runs reuse them.
    """
    folder = resolve_output_folder(spark, output_dir, "stream")
    if model_dir:
        models = load_models(spark, model_dir, ALL_PROFESSIONS, [family])
    else:
        models = _load_or_fit_linear_norms(spark, data_dir, f"{folder}/models")
    requests = stream_table(spark, data_dir, "norm_requests", pace.files_per_batch)
    responses = score_requests(requests, models).selectExpr(
        "request_id",
        "profession",
        "requested_at",
        "nvl2(prediction, 'scored', 'rejected') AS outcome",
        "prediction",
        "norm",
    )
    table = StoredTable(spark, f"{folder}/answers")
    return run_stream_to_table(deduplicate_stream(responses, "request_id"), table, pace)


def _load_or_fit_linear_norms(
    spark: SparkSession, data_dir: str, model_dir: str
) -> list[NormModel]:
    saved_models = [
        load_model(spark, model_dir, Run(name, "ridge")) for name in ALL_PROFESSIONS
    ]
    return (
        saved_models
        if all(saved_models)
        else fit_linear_norms(spark, data_dir, model_dir)[1]
    )
