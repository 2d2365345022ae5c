"""Update job: merge the offices' deliveries and rescore every district."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import DISTRICT_KEYS, JOIN_KEYS
from staffgauge.functions.expressions import aliased_columns, with_columns
from staffgauge.functions.numbers import NULL_DOUBLE
from staffgauge.functions.ratings import assessment
from staffgauge.models.scoring import score_inputs
from staffgauge.operators import merges
from staffgauge.operators.features import (
    build_inputs_from_staff_measures,
    build_inputs_from_raw,
)
from staffgauge.plans.intake import merge_staff_deliveries, load_topic_deliveries
from staffgauge.plans.training import saved_or_linear_models
from staffgauge.session import run_concurrently
from staffgauge.sources.datasets import write_parquet
from staffgauge.sources.deliveries import select_accepted_records
from staffgauge.sources.stored_table import StoredTable
from staffgauge.sources.tables import read_sources, read_table
from staffgauge.storage import materialize, resolve_output_folder, qualify_path

# Functions that merge each non-staff topic's delivered records into its raw table.
_MERGE_FUNCTIONS = {
    "farmland": merges.updated_farmland,
    "population": merges.updated_population,
}

# Features most directly affected by deliveries. Their values are reported before cleaning.
_REPORTED_FEATURES = ("population", "farmland_2024")


def rescore_after_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    family: str = "ridge",
) -> DataFrame:
    """Merge staff, farmland and population deliveries, and report their effect on every norm.

    Uses the ``family`` models in ``model_dir`` if given, and otherwise fits linear norm models on
    the raw tables. Imputation, clipping and scaling are the same as in training, so a district
    without deliveries keeps its result. ``previous_norm`` and ``previous_status`` are the values
    with no deliveries applied.

    The raw tables are not modified. The output contains ``register``, ``delivered`` (ingested
    records), ``updated`` (merged tables), ``quarantine``, ``rated`` (all districts) and ``changed``
    (districts whose norm or status changed). Reruns into the same output add only new deliveries.
    """
    output_dir = resolve_output_folder(spark, output_dir, "update")
    updated_dir = f"{output_dir}/updated"
    if qualify_path(spark, updated_dir) == qualify_path(spark, data_dir):
        raise ValueError(f"The updated tables would replace the raw ones in {data_dir}")
    raw_tables = read_sources(spark, data_dir)

    def update_topic(topic: str) -> DataFrame:
        deliveries_df = load_topic_deliveries(spark, topic, data_dir, output_dir)
        delivered_table = StoredTable(spark, f"{output_dir}/delivered/{topic}")
        merges.append_new_deliveries(
            delivered_table,
            select_accepted_records(deliveries_df, topic, "received_at", "header"),
        )
        merged_df = _MERGE_FUNCTIONS[topic](raw_tables[topic], delivered_table.read())
        write_parquet(merged_df, f"{updated_dir}/{topic}.parquet")
        return read_table(spark, updated_dir, topic)

    jobs = [
        partial(saved_or_linear_models, spark, data_dir, output_dir, model_dir, family),
        partial(merge_staff_deliveries, spark, data_dir, output_dir),
        *(partial(update_topic, topic) for topic in _MERGE_FUNCTIONS),
    ]
    models, staff_measures, *updated_tables = run_concurrently(spark, jobs)

    professions = [model.run.dataset for model in models]
    rating_exprs = assessment()
    previous_cols = aliased_columns(
        previous_norm=rating_exprs["norm"], previous_status=rating_exprs["status"]
    )
    before_df = score_inputs(build_inputs_from_raw(raw_tables, professions), models)
    inputs_df = build_inputs_from_staff_measures(
        {**raw_tables, **dict(zip(_MERGE_FUNCTIONS, updated_tables))}, staff_measures
    )
    raw_features = {
        f"raw_{name}": name if name in inputs_df.columns else NULL_DOUBLE
        for name in _REPORTED_FEATURES
    }
    after_df = score_inputs(with_columns(inputs_df, **raw_features), models).select(
        *(
            "profession",
            *DISTRICT_KEYS,
            "headcount",
            *aliased_columns(**dict(zip(_REPORTED_FEATURES, raw_features))),
        ),
        *("prediction", *aliased_columns(**rating_exprs)),
    )
    join_keys = [*JOIN_KEYS, "profession"]
    comparison_df = after_df.join(
        before_df.select(*join_keys, *previous_cols), join_keys, "left"
    )
    rated_df = materialize(
        comparison_df.select(*after_df.columns, "previous_norm", "previous_status")
    )

    changed_df = rated_df.filter(
        "NOT (norm <=> previous_norm AND status <=> previous_status)"
    )
    outputs = {f"{output_dir}/rated": rated_df, f"{output_dir}/changed": changed_df}
    write_jobs = (
        partial(write_parquet, df, path, "profession") for path, df in outputs.items()
    )
    run_concurrently(spark, write_jobs)
    return rated_df
