"""Candidates are trained on training texts and selected on validation texts alone."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from forumlens.operators import classify
from forumlens.operators.labels import with_split
from forumlens.plans import selection
from forumlens.session import new_work_dir
from forumlens.sources.tables import annotated_tweets


@pytest.fixture(scope="module")
def tweets(spark, sf0001):
    return annotated_tweets(spark, sf0001).cache()


def test_selection(spark, tweets):
    work = new_work_dir(spark, "selection")
    found = {(r.target, r.model, r.setting): r for r in selection.compare_classifiers(spark, tweets, work).collect()}
    assert len(found) == 12
    usual = classify.weighted_f1_by(classify.score_labelled(
        spark, classify.train_classifiers(spark, tweets, new_work_dir(spark, "usual")), tweets), ["target", "split"])
    for r in usual.where("split != 'train'").collect():
        assert found[r.target, "naive_bayes", 1.0][f"{r.split}_f1"] == pytest.approx(r.weighted_f1)
    for target in ("hate_speech", "offensive_language"):
        own = [r for (t, *_), r in found.items() if t == target]
        best = min(own, key=lambda r: (-r.validation_f1, r.model != "naive_bayes", r.setting))
        assert [r for r in own if r.selected] == [best]
        texts = tweets.where("tweet is not null").select("id", F.col("tweet").alias(classify.TEXT))
        assert PipelineModel.load(f"{work}/selected/{target}").transform(texts).where("prediction = 1").count() > 0

    # Other labels on the test texts change the test figures only.
    changed = with_split(tweets).withColumn("class", F.when(F.col("split") == "test", "1").otherwise(F.col("class")))
    again = selection.compare_classifiers(spark, changed.select(*tweets.columns), new_work_dir(spark, "selection"))
    for r in again.collect():
        before = found[r.target, r.model, r.setting]
        assert (r.validation_f1, r.selected) == (pytest.approx(before.validation_f1), before.selected)
    assert any(r.test_f1 != found[r.target, r.model, r.setting].test_f1 for r in again.collect())


def test_one_class_is_an_error(spark, tweets):
    with pytest.raises(classify.SingleClassError):
        selection.compare_classifiers(spark, tweets.withColumn("class", F.lit("0")), new_work_dir(spark, "selection"))
