"""Parse study result files into DataFrames of metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staffgauge.domain import HOLDOUT_METHODS, PROFESSIONS, STATUSES
from staffgauge.functions.expressions import (
    aliased_columns,
    position_in,
    record,
    with_columns,
)
from staffgauge.functions.json_values import (
    is_json_object,
    json_double,
    json_doubles,
    json_elements,
    json_long,
    json_member,
    json_string,
)
from staffgauge.functions.ratings import r2_band
from staffgauge.sources.run_files import RunFiles, get_latest_files

RUN_KEYS = ["study_id", "profession", "model_name"]

# Field parsers for each file type. Values of the wrong JSON type are ignored.
TEST_FIELDS = {
    **dict.fromkeys(("mae", "rmse", "r2", "mape"), json_double),
    "num_samples": json_long,
}
COUNTED_STATUSES = ("surplus", "deficit", "balanced")
HISTORY_FIELDS = dict.fromkeys(
    ("train_loss", "val_loss", "val_mae", "val_r2", "lr"), json_doubles
)
AUGMENTATION_FIELDS = {
    **dict.fromkeys(("profession", "augmentation"), json_string),
    **dict.fromkeys(("train_size", "epochs"), json_long),
    **dict.fromkeys(("r2", "mae", "rmse"), json_double),
}
HOLDOUT_FIELDS = dict.fromkeys(
    ("internal_r2", "external_r2", "internal_mae", "external_mae"), json_double
)


def _json_field_exprs(json_expr: str, fields: dict) -> dict[str, str]:
    return {name: parse(json_member(json_expr, name)) for name, parse in fields.items()}


def parse_evaluation_files(files: RunFiles) -> DataFrame:
    """Parse metrics from the latest test result files, keeping rows for unreadable files."""
    count_exprs = {
        name: json_long(
            json_member("document", f"classification_counts.{STATUSES[name]}")
        )
        for name in COUNTED_STATUSES
    }
    return get_latest_files(
        files,
        "test_results",
        **_json_field_exprs("document", TEST_FIELDS),
        **count_exprs,
    )


def build_evaluations(parsed_files: DataFrame) -> DataFrame:
    """Return one row per readable file from :func:`parse_evaluation_files`, with its ``r2_band``."""
    derived_columns = aliased_columns(
        **{name: f"nvl({name}, 0)" for name in COUNTED_STATUSES}, r2_band=r2_band("r2")
    )
    return parsed_files.filter("readable").select(
        *RUN_KEYS, *TEST_FIELDS, *derived_columns
    )


def select_best_models(evaluations: DataFrame, models: Sequence[str]) -> DataFrame:
    """Select the :func:`build_evaluations` row with the highest R² per study and profession.

    Ties go to the model listed first in ``models``.
    """
    sort_key = f"struct(r2, -{position_in('model_name', models)})"
    grouped = evaluations.filter("r2 IS NOT NULL").groupBy("study_id", "profession")
    aggregates = aliased_columns(
        best=f"max_by(struct(model_name, r2, mae), {sort_key})", candidates="count(*)"
    )
    return grouped.agg(*aggregates).select(
        "study_id", "profession", "best.*", "candidates"
    )


def epochs(files: RunFiles) -> DataFrame:
    """Return one row per stored run and epoch, with the running minimum validation loss."""
    histories = get_latest_files(
        files, "history", **_json_field_exprs("document", HISTORY_FIELDS)
    )
    explode_expr = (
        f"posexplode(arrays_zip({', '.join(HISTORY_FIELDS)})) AS (place, figures)"
    )
    epoch_rows = histories.selectExpr(*RUN_KEYS, "file_name", explode_expr)
    # get_latest_files already partitioned by these keys, so the window sorts without a shuffle.
    previous_min_loss = """min(figures.val_loss) OVER (
        PARTITION BY study_id, file_name ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    return with_columns(epoch_rows, before=previous_min_loss).selectExpr(
        *RUN_KEYS,
        "place + 1 AS epoch",
        "figures.*",
        "least(before, figures.val_loss) AS best_val_loss",
        "figures.val_loss IS NOT NULL AND nvl(figures.val_loss < before, true) AS improved",
    )


def find_early_stopping_points(files: RunFiles, patience: int) -> DataFrame:
    """Find where early stopping would end each stored run, in one pass over its validation losses."""
    if patience < 1:
        raise ValueError("patience must be at least 1")
    losses = json_member("document", "val_loss")
    stop_expr = f"""aggregate(
        {json_doubles(losses)},
        struct(0 AS epoch, 0 AS best_epoch, double(NULL) AS best_loss),
        (at, loss) -> CASE
            WHEN at.epoch - at.best_epoch >= {patience} THEN at
            WHEN loss < nvl(at.best_loss, double('Infinity'))
                THEN struct(at.epoch + 1 AS epoch, at.epoch + 1 AS best_epoch, loss AS best_loss)
            ELSE struct(at.epoch + 1 AS epoch, at.best_epoch, at.best_loss)
        END
    )"""
    epoch_count = f"size({json_elements(losses)})"
    runs = get_latest_files(files, "history", epochs_logged=epoch_count, stop=stop_expr)
    return runs.filter("epochs_logged > 0").select(
        *RUN_KEYS,
        "epochs_logged",
        *aliased_columns(
            stop_epoch="stop.epoch",
            stopped_early=f"stop.epoch - stop.best_epoch >= {patience}",
            best_epoch="nullif(stop.best_epoch, 0)",
            best_val_loss="stop.best_loss",
        ),
    )


def augmentation_runs(files: RunFiles) -> DataFrame:
    """Return one row per augmentation run that has a profession, with its position in the file."""
    run_struct = record(
        run_no="place + 1", **_json_field_exprs("run", AUGMENTATION_FIELDS)
    )
    runs_expr = f"transform({json_elements('document')}, (run, place) -> {run_struct})"
    runs = get_latest_files(files, "augmentation", runs=runs_expr).selectExpr(
        "study_id", "inline(runs)"
    )
    return runs.filter("profession IS NOT NULL")


def parse_holdout_runs(files: RunFiles) -> DataFrame:
    """Parse each study's stored hold-out results into one row per method and profession."""
    entries = ", ".join(
        record(
            method=f"'{m}'",
            profession=f"'{p}'",
            entry=json_member("document", f"{m}.{p}"),
        )
        for m in HOLDOUT_METHODS
        for p in PROFESSIONS
    )
    valid_entries = f"filter(array({entries}), run -> {is_json_object('run.entry')})"
    metric_exprs = _json_field_exprs("run.entry", HOLDOUT_FIELDS)
    run_struct = record(
        method="run.method", profession="run.profession", **metric_exprs
    )
    studies = get_latest_files(
        files, "external", runs=f"transform({valid_entries}, run -> {run_struct})"
    )
    return studies.selectExpr("study_id", "inline(runs)")
