"""Random forests and gradient-boosted trees, trained with MLlib."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staffgauge.functions.expressions import aliased_columns, with_columns
from staffgauge.functions.metrics import headcount_metrics
from staffgauge.models.fitting import (
    SINGLE_PRECISION,
    Examples,
    FitResult,
    History,
    RoundMetrics,
    Run,
    TrainSettings,
)
from staffgauge.session import iter_completed

FOREST = {"numTrees": 20, "maxDepth": 6, "minInstancesPerNode": 5, "maxBins": 64}
BOOSTED_TREE = {"maxDepth": 3, "minInstancesPerNode": 5, "maxBins": 64}
BOOSTING_RATE = 0.1

_COLUMNS = {"featuresCol": "_vector", "labelCol": "headcount"}
_MODEL_TYPES = {
    "forest": RandomForestRegressionModel,
    "boosted_trees": GBTRegressionModel,
}


@dataclass(frozen=True)
class Trees:
    """A fitted MLlib tree ensemble."""

    family: str
    ensemble: RandomForestRegressionModel | GBTRegressionModel

    @property
    def size(self) -> int:
        """The total number of nodes across all trees."""
        return self.ensemble.totalNumNodes

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column and drop the ``vector`` column."""
        return self.ensemble.transform(_with_ml_vector(rows)).drop("vector", "_vector")

    def save(self, folder: str) -> dict:
        """Save the model in MLlib format to a new subfolder, preserving earlier versions."""
        version = f"version-{uuid.uuid4().hex}"
        self.ensemble.save(f"{folder}/{version}")
        return {"family": self.family, "version": version}

    @classmethod
    def load(cls, folder: str, metadata: dict) -> "Trees":
        """Load a model using the metadata returned by :meth:`save`."""
        path = f"{folder}/{metadata.get('version', '')}"
        return cls(metadata["family"], _MODEL_TYPES[metadata["family"]].load(path))


def fit_trees(
    examples: Examples, families: Sequence[str], settings: TrainSettings
) -> Iterator[dict[Run, FitResult]]:
    """Fit ``forest``, ``boosted_trees`` or both on each dataset, yielding runs as they complete."""
    # MLlib samples per partition, so fix the partitioning first for reproducible results.
    shards = examples.in_shards(settings)

    def fit(run: Run) -> dict[Run, FitResult]:
        dataset_df = shards[run.dataset].rows
        vectors = (
            _with_ml_vector(dataset_df)
            .select("split", "headcount", "_vector")
            .persist()
        )
        fit_model = _fit_forest if run.family == "forest" else _fit_boosted
        try:
            return {run: fit_model(vectors, settings)}
        finally:
            vectors.unpersist()

    runs = [
        Run(dataset, family) for dataset in examples.features for family in families
    ]
    return iter_completed(
        examples.rows.sparkSession, (partial(fit, run) for run in runs)
    )


def _with_ml_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_vector", array_to_vector(expr(SINGLE_PRECISION)))


class Boosting:
    """Incremental gradient boosting with squared error loss, one tree per round.

    MLlib's training loop cannot be resumed, and its early stopping has no patience setting. This
    class fits the same trees on ``vectors``, but only as many as the caller requests.
    """

    def __init__(self, vectors: DataFrame, seed: int):
        self._vectors = vectors
        self._seed = seed
        self._trees = []
        self._scored = with_columns(vectors, prediction="0D")

    def rounds(self) -> Iterator[RoundMetrics]:
        """Fit one more tree per iteration and yield the updated ensemble's metrics."""
        while True:
            # The first tree fits the headcounts; later trees fit the negative gradient of the loss.
            label_expr = (
                f"{2 if self._trees else 1} * (headcount - prediction) AS headcount"
            )
            train_df = self._scored.filter("split = 'train'").selectExpr(
                label_expr, "_vector"
            )
            estimator = DecisionTreeRegressor(
                **_COLUMNS, **BOOSTED_TREE, seed=self._seed
            )
            self._trees.append(estimator.fit(train_df))
            self._scored = self.ensemble(len(self._trees)).transform(self._vectors)
            yield _compute_round_metrics(self._scored)._replace(lr=BOOSTING_RATE)

    def ensemble(self, count: int) -> GBTRegressionModel:
        """Build a model from the first ``count`` trees. Only the JVM exposes this constructor."""
        spark = self._vectors.sparkSession
        package = "org.apache.spark.ml.regression"
        new_array = spark.sparkContext._gateway.new_array
        trees = new_array(
            getattr(spark._jvm, f"{package}.DecisionTreeRegressionModel"), count
        )
        weights = new_array(spark._jvm.double, count)
        for i, tree in enumerate(self._trees[:count]):
            trees[i], weights[i] = tree._java_obj, BOOSTING_RATE if i else 1.0
        java_model_class = getattr(spark._jvm, f"{package}.GBTRegressionModel")
        model = GBTRegressionModel(java_model_class("boosted_trees", trees, weights))
        return model.setFeaturesCol(_COLUMNS["featuresCol"])


def _compute_round_metrics(scored_df: DataFrame) -> RoundMetrics:
    metrics_df = scored_df.groupBy("split").agg(
        *aliased_columns(**headcount_metrics("mse", "mae", "r2"))
    )
    metrics_by_split = {split: metrics for split, *metrics in metrics_df.collect()}
    return RoundMetrics(
        metrics_by_split["train"][0], *metrics_by_split.get("validation", ())
    )


def _fit_forest(vectors: DataFrame, settings: TrainSettings) -> FitResult:
    estimator = RandomForestRegressor(**_COLUMNS, **FOREST, seed=settings.seed)
    forest = estimator.fit(vectors.filter("split = 'train'"))
    return FitResult(
        Trees("forest", forest),
        History([_compute_round_metrics(forest.transform(vectors))]),
    )


def _fit_boosted(vectors: DataFrame, settings: TrainSettings) -> FitResult:
    boosting = Boosting(vectors, settings.seed)
    history = History.until_stopped(boosting.rounds(), settings)
    return FitResult(
        Trees("boosted_trees", boosting.ensemble(history.best_round)), history
    )
