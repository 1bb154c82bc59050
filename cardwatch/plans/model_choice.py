"""Let kinds of fraud classifier compete on a period none of them has seen, and keep the best."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.fraud_features import REALTIME_FEATURES
from cardwatch.plans import inputs
from cardwatch.plans.model import SEED, fit_classifier, held_out_scores, model_path, realtime_training
from cardwatch.plans.settings import materialize

CHOSEN = "chosen_classifier"


def competing_classifiers() -> dict[str, object]:
    """The untrained classifiers by the name of their kind."""
    columns = {"labelCol": "label", "featuresCol": "features"}
    return {
        "boosted_trees": GBTClassifier(maxIter=30, maxDepth=4, seed=SEED, **columns),
        "logistic_regression": LogisticRegression(regParam=0.001, **columns),
        "random_forest": RandomForestClassifier(numTrees=80, maxDepth=8, seed=SEED, **columns),
    }


def area_under_roc(scores: DataFrame) -> float:
    """How often a fraud gets a higher ``fraud_probability`` than another transaction; equal ones count half."""
    pairs = scores.select("fraud_probability", F.col("is_fraud").cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label", numBins=0)
    # Rounded, so that the order in which Spark adds up partial areas cannot part equal ones.
    return round(evaluator.evaluate(pairs), 12)


def choose_fraud_model(
    spark: SparkSession,
    data_dir: str,
    valid_from: str = "2023-07-01 00:00:00",
    cutoff: str = "2023-10-01 00:00:00",
    classifiers: dict[str, object] | None = None,
) -> DataFrame:
    """Train each kind of classifier on the labelled transactions before ``valid_from`` and let them score those up to ``cutoff``.

    Returns one row per kind and scored transaction: model, id, is_fraud,
    fraud_probability, and whether the kind was ``chosen``, which is the one
    with the largest area under the ROC curve (the first by name, if equal).
    That kind is then trained on everything before ``cutoff`` and saved under
    :data:`CHOSEN`.  Transactions from ``cutoff`` on are not read, so they stay
    fit for a final test.
    """
    data = realtime_training(spark, data_dir, before=cutoff)
    early = F.col("ts") < F.lit(valid_from).cast("timestamp_ntz")
    classifiers = classifiers or competing_classifiers()
    scores = {}
    for kind, classifier in sorted(classifiers.items()):
        model = fit_classifier(spark, data.filter(early), REALTIME_FEATURES, classifier)
        scores[kind] = materialize(spark, held_out_scores(model, data.filter(~early)), f"scores-{kind}")
    areas = {kind: area_under_roc(scored) for kind, scored in scores.items()}
    best = max(areas, key=areas.get)
    final = fit_classifier(spark, data, REALTIME_FEATURES, classifiers[best])
    final.write().overwrite().save(model_path(spark, data_dir, CHOSEN))
    rows = [scored.select(F.lit(kind).alias("model"), "*", F.lit(kind == best).alias("chosen")) for kind, scored in scores.items()]
    return reduce(DataFrame.unionByName, rows)
