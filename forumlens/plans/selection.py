"""Choosing each flag's classifier on texts that no candidate was trained on."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.operators import classify
from forumlens.operators.components import stored
from forumlens.session import new_work_dir
from forumlens.sources.tables import annotated_tweets

#: Settings tried for each kind of model: smoothing, and weight of the squared terms.
SMOOTHING = (0.1, 1.0, 10.0)
PENALTY = (0.001, 0.01, 0.1)


def candidates(target: str) -> dict[tuple[str, float], NaiveBayes | LogisticRegression]:
    """The untrained models for a flag, by name and setting."""
    columns = {"labelCol": target, "featuresCol": classify.FEATURES}
    bayes = {("naive_bayes", s): NaiveBayes(smoothing=s, modelType="multinomial", **columns) for s in SMOOTHING}
    # Without standardisation, so that the penalty applies to the weights of raw counts.
    return bayes | {("logistic_regression", s): LogisticRegression(
        regParam=s, elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-7, **columns) for s in PENALTY}


def compare_classifiers(spark: SparkSession, tweets: DataFrame, work_dir: str) -> DataFrame:
    """Train every candidate on the training texts, and select by F1 on the validation texts.

    Test texts take no part in either. The selected model of each flag is saved with its
    text stages under ``work_dir``/selected/<flag>. Ties go to Naive Bayes, then to the
    smaller setting. Raises ``SingleClassError`` if a flag's training texts hold one class.
    """
    trained = classify.train_classifiers(spark, tweets, work_dir)
    features = spark.read.parquet(trained.features_path)
    train = features.where("split = 'train'").select(classify.FEATURES, *trained.targets).cache()
    heldout = features.where("split != 'train'").select("split", classify.FEATURES, *trained.targets)
    fitted, predictions = {}, []
    for target in trained.targets:
        for (name, setting), model in candidates(target).items():
            fitted[target, name, setting] = model = model.fit(train)
            predictions.append(model.transform(heldout).select(
                F.lit(target).alias("target"), F.lit(name).alias("model"), F.lit(setting).alias("setting"), "split",
                F.col(target).alias("label"), F.col("prediction").cast("int").alias("prediction")))
    train.unpersist()
    key = ["target", "model", "setting"]
    scores = classify.weighted_f1_by(reduce(DataFrame.unionByName, predictions), [*key, "split"])
    by_split = [F.max(F.when(F.col("split") == s, F.col("weighted_f1"))).alias(f"{s}_f1") for s in ("validation", "test")]
    best_first = Window.partitionBy("target").orderBy(
        F.desc("validation_f1"), F.col("model") != "naive_bayes", "setting")
    # One row per candidate.
    result = stored(scores.groupBy(*key).agg(*by_split).withColumn("selected", F.row_number().over(best_first) == 1),
                    f"{work_dir}/comparison")
    text_stages = trained.model().stages[:-len(trained.targets)]
    for r in result.where("selected").collect():
        PipelineModel([*text_stages, fitted[r["target"], r["model"], r["setting"]]]).write().save(
            f"{work_dir}/selected/{r['target']}")
    return result


def classifier_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes against logistic regression: F1 of each setting, and which one to use per flag."""
    return compare_classifiers(spark, annotated_tweets(spark, data_dir), new_work_dir(spark, "selection"))
