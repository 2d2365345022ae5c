"""Feature engineering job: build one wide feature table per profession from the raw tables."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession

from staffgauge.domain import (
    ALL_PROFESSIONS,
    DISTRICT_KEYS,
    PROFESSIONS,
    YEARS,
    validate_choices,
    select_features,
)
from staffgauge.functions.expressions import aliased_columns
from staffgauge.functions.numbers import NULL_DOUBLE
from staffgauge.operators import features, totals
from staffgauge.operators.audit import audit_join_keys
from staffgauge.session import run_concurrently
from staffgauge.sources.datasets import read_csv, write_csv
from staffgauge.sources.tables import (
    ALL_SOURCES,
    COMMON_SOURCES,
    read_sources,
    read_table,
    read_tables,
)
from staffgauge.storage import exists, resolve_output_folder, write_document

log = logging.getLogger(__name__)

# Subfolders of a data folder to search for feature tables, in order of precedence.
FEATURE_SUBFOLDERS = ("data/processed/", "")


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw tables for rows that a join on the district keys would drop or duplicate."""
    tables = read_tables(spark, data_dir, *ALL_SOURCES)
    return audit_join_keys(tables.pop("staff"), tables)


def staff_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the register's decimal-comma strings, returning one row per district and profession."""
    return features.staff_by_profession(read_table(spark, data_dir, "staff"))


def latest_adult_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's latest known adult population and its year."""
    return totals.get_latest_adult_population(read_table(spark, data_dir, "population"))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate livestock, farmland and production by district and year, with mean and trend."""
    columns = [*(f"total_{year}" for year in YEARS), "total_mean", "total_trend"]

    def aggregate_measure(measure: str, source_df: DataFrame) -> DataFrame:
        df = totals.aggregate_yearly_totals(
            source_df, "total", with_trend=measure == "farmland"
        )
        exprs = (
            name if name in df.columns else f"{NULL_DOUBLE} AS {name}"
            for name in columns
        )
        return df.selectExpr(f"'{measure}' AS measure", *DISTRICT_KEYS, *exprs)

    tables = read_tables(spark, data_dir, *features.YEARLY_MEASURES)
    totals_df = reduce(
        DataFrame.union, (aggregate_measure(*item) for item in tables.items())
    )
    return totals_df.withColumnRenamed("total_trend", "trend")


def inspection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum inspections by district, including districts missing from the staff register."""
    return totals.count_inspections(read_table(spark, data_dir, "inspections"))


def workload_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate work items, hours and booking counts by profession and district."""
    return totals.work_totals(
        read_table(spark, data_dir, "workload"), entries="count(*)"
    )


def district_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build district features: geography, population, yearly totals, inspections and ratios."""
    tables = read_sources(spark, data_dir, (*COMMON_SOURCES, "production"))
    return features.build_district_features(tables)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target and features, with exactly one row per profession and district."""
    inputs_df = features.build_inputs_from_raw(read_sources(spark, data_dir))
    features.get_available_features(inputs_df, select_features())
    return inputs_df


def build_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``<profession>_features`` as CSV for every profession and return the combined rows."""
    folder = resolve_output_folder(spark, output_dir, "features")
    features_df, get_profession_table = features.feature_tables(
        read_sources(spark, data_dir)
    )

    def write_table(profession: str) -> dict:
        df = get_profession_table(profession)
        observation = Observation()
        observed_df = df.observe(observation, *aliased_columns(rows="count(*)"))
        write_csv(observed_df, f"{folder}/{profession}_features", byte_order_mark=True)
        return {"profession": profession, "columns": len(df.columns), **observation.get}

    shapes = run_concurrently(
        spark, (partial(write_table, profession) for profession in PROFESSIONS)
    )
    write_document(spark, f"{folder}/feature_tables.json", shapes)
    for shape in shapes:
        log.info("%(profession)s: %(rows)d rows, %(columns)d columns", shape)
    return features_df


def load_feature_table(spark: SparkSession, folder: str, profession: str) -> DataFrame:
    """Read one profession's feature table from the CSV output of :func:`build_feature_tables`."""
    validate_choices("profession", [profession], PROFESSIONS)
    paths = [
        f"{folder}/{subfolder}{profession}_features" for subfolder in FEATURE_SUBFOLDERS
    ]
    for path in paths:
        if exists(spark, path):
            return read_csv(spark, path, features.FEATURE_TABLE_TYPES)
    raise FileNotFoundError(
        f"No feature table for {profession} at {' or '.join(paths)}"
    )


def load_feature_tables(
    spark: SparkSession, folder: str, professions: Sequence[str] = ALL_PROFESSIONS
) -> DataFrame:
    """Read and union the professions' feature tables, adding a ``profession`` column."""

    def load(profession: str) -> DataFrame:
        df = load_feature_table(spark, folder, profession)
        if "headcount" not in df.columns:
            raise ValueError(f"The feature table of {profession} has no headcounts")
        return df.selectExpr(f"'{profession}' AS profession", "*")

    tables = run_concurrently(
        spark, (partial(load, profession) for profession in professions)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def load_profession_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profession: str = "gida",
) -> DataFrame:
    """Write all feature tables, then read back one profession's table for training."""
    validate_choices("profession", [profession], PROFESSIONS)
    folder = resolve_output_folder(spark, output_dir, "features")
    build_feature_tables(spark, data_dir, folder)
    return load_feature_table(spark, folder, profession)
