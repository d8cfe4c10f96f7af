"""Soft-voting ensemble of MLlib logistic regression, boosted trees and a random forest of unlimited depth.

Training: impute (forward fill over the file order, then column means, then
0), split with a seeded stratified split, fit the scaler on the training part,
and fit the three classifiers: the regression in a ``Pipeline`` whose first
stage holds the scaler constants, and at the same time both kinds of trees, on
the same scaled columns and bins. Scoring is ``PipelineModel.transform`` followed by the mean of the
three class-1 probabilities, a Column expression.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.config import VITALS
from wardwatch.models.boosting import Boosted, fit_boosted_models
from wardwatch.models.forest import NODE_ROWS, Forest, bin_cuts, fit_forest
from wardwatch.models.metrics import classification_metrics
from wardwatch.models.scaling import fit_scaler, scaler_stage
from wardwatch.models.split import stratified_split
from wardwatch.session import fresh_dir


def scaled_names(features: Sequence[str]) -> list[str]:
    return [f"{f}_z" for f in features]


@dataclasses.dataclass(frozen=True)
class EnsembleParams:
    """Classifier settings. Defaults: logistic regression with L2 C=1, 100 trees of any depth, 100 boosting rounds of depth 6."""

    forest_trees: int = 100
    forest_max_depth: int | None = None
    boosted_rounds: int = 100
    boosted_depth: int = 6
    boosted_step: float = 0.3
    max_bins: int = 128
    seed: int = 42


@dataclasses.dataclass
class Ensemble:
    """A fitted ensemble: the MLlib pipeline, the boosted trees and the forest plus their feature order, scaler constants and metrics."""

    model: PipelineModel
    boosted: Boosted
    forest: Forest
    features: list[str]
    scaler: dict[str, tuple[float, float]]
    metrics: dict[str, float] = dataclasses.field(default_factory=dict)
    means: dict[str, float | None] = dataclasses.field(default_factory=dict)

    def probabilities(self, df: DataFrame) -> DataFrame:
        """Add the three class-1 probabilities and their mean ``probability`` to imputed rows."""
        out = self.model.transform(df)
        out = out.withColumn("p_forest", self.forest.probability(df.sparkSession, scaled_names(self.features)))
        out = out.withColumn("p_boosted", self.boosted.probability(scaled_names(self.features)))
        out = out.withColumn("p_logistic", class_one("logistic_prob"))
        out = out.withColumn("probability", (F.col("p_logistic") + F.col("p_forest") + F.col("p_boosted")) / 3.0)
        drop = [c for c in out.columns if c.endswith(("_prob", "_raw", "_pred")) or c.endswith("_z")]
        return out.drop(*drop, "_features")

    def save(self, path: str) -> None:
        """Write the pipeline, the forest and a JSON metadata record next to them."""
        self.model.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.builder.getOrCreate()
        self.forest.save(spark, f"{path}/forest")
        meta = json.dumps({"features": self.features, "scaler": self.scaler, "metrics": self.metrics,
                           "means": self.means, "cuts": self.forest.cuts, "boosted": self.boosted.to_lists()})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @staticmethod
    def load(path: str, spark: SparkSession | None = None) -> "Ensemble":
        spark = spark or SparkSession.getActiveSession()
        model = PipelineModel.load(f"{path}/pipeline")
        meta = json.loads(spark.read.schema("meta string").json(f"{path}/meta").first()["meta"])
        scaler = {k: (float(v[0]), float(v[1])) for k, v in meta["scaler"].items()}
        forest = Forest(f"{path}/forest", meta["cuts"])
        boosted = Boosted.from_lists(meta["boosted"], meta["cuts"])
        return Ensemble(model, boosted, forest, meta["features"], scaler, meta["metrics"], meta.get("means", {}))


def build_pipeline(scaler: dict[str, tuple[float, float]], features: Sequence[str], label: str, n_train: int) -> Pipeline:
    stages = [
        scaler_stage(scaler),
        VectorAssembler(inputCols=scaled_names(features), outputCol="_features", handleInvalid="keep"),
        # sklearn's C=1 objective is sum(log loss) + |w|^2 / 2; MLlib averages the loss, so regParam = 1/n.
        LogisticRegression(featuresCol="_features", labelCol=label, regParam=1.0 / max(n_train, 1),
                           elasticNetParam=0.0, standardization=False, maxIter=200,
                           probabilityCol="logistic_prob", rawPredictionCol="logistic_raw",
                           predictionCol="logistic_pred"),
    ]
    return Pipeline(stages=stages)


def class_one(probability: str) -> Column:
    """Class 1 of MLlib's probabilities. A model that saw only class 0 has a one-element vector: its class-1 probability is 0."""
    return F.coalesce(F.get(vector_to_array(F.col(probability)), 1), F.lit(0.0))


def prepare_training(
    imputed: DataFrame, label: str, features: Sequence[str], params: EnsembleParams, key: str
) -> tuple[DataFrame, DataFrame, dict[str, tuple[float, float]], DataFrame]:
    """The split rows (checkpointed), their training part, its scaler constants and the training part with scaled columns."""
    data = imputed.withColumn(label, F.col(label).cast("double"))
    split = stratified_split(data, label, seed=params.seed, key=key).checkpoint()
    train = split.where(F.col("part") == "train")
    scaler = fit_scaler(train, features)
    return split, train, scaler, scaler_stage(scaler).transform(train)


def fit_classifier(
    kind: str, imputed: DataFrame, label: str, features: Sequence[str] = VITALS, params: EnsembleParams = EnsembleParams(), key: str = "row_no"
) -> DataFrame:
    """Train only the ``logistic``, ``forest`` or ``boosted`` member of the ensemble; returns the test part with its ``probability``."""
    spark, names = imputed.sparkSession, scaled_names(features)
    split, train, scaler, scaled = prepare_training(imputed, label, features, params, key)
    test = split.where(F.col("part") == "test")
    if kind == "logistic":
        model = build_pipeline(scaler, features, label, train.count()).fit(train)
        return model.transform(test).withColumn("probability", class_one("logistic_prob"))
    cuts = bin_cuts(scaled, names, params.max_bins)
    if kind == "forest":
        forest = fit_forest(scaled, label, names, fresh_dir(spark, "forest"), params.forest_trees, params.forest_max_depth,
                            params.max_bins, params.seed, key, NODE_ROWS, cuts)
        chance = forest.probability(spark, names)
    else:
        boosted = fit_boosted_models([(scaled, label, cuts)], names, params.boosted_rounds, params.boosted_depth, params.boosted_step)[0]
        chance = boosted.probability(names)
    return scaler_stage(scaler).transform(test).withColumn("probability", chance)


def fit_ensemble(
    imputed: DataFrame, label: str, features: Sequence[str] = VITALS, params: EnsembleParams = EnsembleParams(),
    key: str = "row_no",
) -> tuple[Ensemble, DataFrame]:
    """Split, scale and fit; returns the ensemble and the scored test part (with ``prediction``)."""
    return fit_ensembles([(imputed, label)], features, params, key)[0]


def fit_ensembles(
    training: Sequence[tuple[DataFrame, str]], features: Sequence[str] = VITALS, params: EnsembleParams = EnsembleParams(),
    key: str = "row_no",
) -> list[tuple[Ensemble, DataFrame]]:
    """``fit_ensemble`` for several pairs of imputed rows and label column at once.

    The labelled rows are checkpointed once so the three fits, the means and
    the evaluation reuse them instead of recomputing the imputation.
    """
    spark = training[0][0].sparkSession
    names = scaled_names(features)

    def prepare(imputed: DataFrame, label: str) -> tuple:
        prepared = prepare_training(imputed, label, features, params, key)
        return *prepared, bin_cuts(prepared[3], names, params.max_bins)

    def finish(place: int, split: DataFrame, train: DataFrame, scaler: dict, scaled: DataFrame, cuts: list, boosted: Future) -> tuple[Ensemble, DataFrame]:
        label = labels[place]
        n_train = train.count()
        model = build_pipeline(scaler, features, label, n_train).fit(train)
        forest = fit_forest(scaled, label, names, fresh_dir(spark, "forest"), params.forest_trees, params.forest_max_depth,
                            params.max_bins, params.seed, key, NODE_ROWS, cuts)
        means = split.agg(*[F.avg(c).alias(c) for c in features]).first().asDict()
        ens = Ensemble(model, boosted.result()[place], forest, list(features), scaler, means=means)
        scored = ens.probabilities(split.where(F.col("part") == "test")).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        m = classification_metrics(scored.withColumn(label, F.col(label).cast("int")), label, "prediction").first()
        ens.metrics = {k: float(m[k]) for k in ("accuracy", "precision", "recall", "f1")}
        ens.metrics.update({"n_train": float(n_train), "n_test": float(m["tp"] + m["fp"] + m["tn"] + m["fn"])})
        return ens, scored

    labels = [label for _, label in training]
    with ThreadPoolExecutor(len(training) + 1) as pool:
        submit = lambda fit, *args: pool.submit(inheritable_thread_target(spark)(fit), *args)
        prepared = [p.result() for p in [submit(prepare, *t) for t in training]]
        # Boosting is a long chain of short jobs, which leaves most cores free for the others.
        boosted = submit(fit_boosted_models, [(p[3], label, p[4]) for p, label in zip(prepared, labels)], names,
                         params.boosted_rounds, params.boosted_depth, params.boosted_step)
        return [f.result() for f in [submit(finish, place, *p, boosted) for place, p in enumerate(prepared)]]
