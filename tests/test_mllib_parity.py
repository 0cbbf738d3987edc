"""Our DataFrame formulations agree with stock MLlib, and saved models reload."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from forumlens.operators import classify
from forumlens.session import new_work_dir
from forumlens.sources.tables import annotated_tweets, comment_nodes


@pytest.fixture(scope="module")
def trained(spark, sf001):
    tweets = annotated_tweets(spark, sf001)
    return tweets, classify.train_classifiers(spark, tweets, new_work_dir(spark, "parity"))


def test_weighted_f1_equals_mllib_evaluator(spark, trained):
    tweets, model = trained
    scored = classify.score_labelled(spark, model, tweets, splits=("test",))
    ours = {r.target: r.weighted_f1 for r in classify.weighted_f1_by(scored, ["target"]).collect()}
    for target, value in ours.items():
        rows = scored.where(F.col("target") == target).select(
            F.col("label").cast("double").alias("label"),
            F.col("prediction").cast("double").alias("prediction"))
        mllib = MulticlassClassificationEvaluator(
            labelCol="label", predictionCol="prediction", metricName="f1").evaluate(rows)
        assert value == pytest.approx(mllib, abs=1e-12)


def test_vocabulary_equals_count_vectorizer_terms(spark, trained):
    _, model = trained
    train = spark.read.parquet(model.terms_path).where(F.col("split") == "train")
    stock = CountVectorizer(inputCol=classify.TERMS, outputCol="v").fit(train)
    ours = {r.term: r.n for r in spark.read.parquet(model.vocab_path).collect()}
    assert set(stock.vocabulary) == set(ours)


def test_reloaded_model_scores_the_same_in_any_layout(spark, sf001, trained):
    _, model = trained
    texts = (comment_nodes(spark, sf001).where(
        (F.col("kind") == "comment") & F.col("body").isNotNull())
        .select("comment_id", "fetched_at", "body").dropDuplicates(["comment_id", "fetched_at"]))
    keep = ["comment_id", "fetched_at"]
    cols = [*keep, "target", "prediction", F.round("log_odds", 9).alias("lo")]
    a = classify.score(model.fitted, texts, "body", keep).select(*cols)
    b = classify.score(PipelineModel.load(model.model_path), texts.repartition(13, "body"),
                       "body", keep).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
