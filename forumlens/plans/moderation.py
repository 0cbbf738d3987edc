"""Jobs for moderators: daily flags on landed comments, texts to label by hand, repeat offenders, drift."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.timefmt import instant, utc_date, week_start
from forumlens.operators import classify, features
from forumlens.operators.components import stored
from forumlens.operators.labels import TARGETS
from forumlens.operators.landings import ranked
from forumlens.plans.scoring import classifiers, latest_comment_texts, train_and_save
from forumlens.plans.state import GONE
from forumlens.session import new_work_dir
from forumlens.sources.collections import Store
from forumlens.sources.tables import comment_nodes, load_table

#: A comment's versions in order; the last one counts.
VERSION = ["fetched_at", "landed_at", "feed", "snapshot_date"]
RUNS, REPORT = "moderation_runs", "moderation_report"


def comment_steps(state: DataFrame | None, rows: DataFrame, model: PipelineModel, work_dir: str) -> DataFrame:
    """What each landing day did to each comment of ``rows``, in order of the days.

    One row per comment and day, and one without a day for what ``state`` held before:
    the comment's version after that day, whether the comment is ``new`` or its text
    ``changed``, each classifier's prediction, and whether it stood flagged (``flag_*``) and
    had done so before (``was_*``). Only new and changed texts are scored. ``last`` marks a
    comment's final row.
    """
    targets = list(TARGETS)
    days = rows.groupBy("comment_id", utc_date(F.col("landed_at")).alias("landed_on")).agg(
        F.max(F.struct(*VERSION, "body")).alias("version"))
    if state is not None:
        known = state.join(days.select("comment_id").distinct(), "comment_id", "left_semi")
        days = days.unionByName(known.select("comment_id", "version", *[f"pred_{t}" for t in targets]),
                                allowMissingColumns=True)
    else:
        days = days.withColumns({f"pred_{t}": F.lit(None).cast("int") for t in targets})
    by_day = Window.partitionBy("comment_id").orderBy(F.asc_nulls_first("landed_on"))
    after = days.withColumn("version", F.max("version").over(by_day))
    before = F.lag("version").over(by_day)
    after = stored(after.withColumns({
        "new": before.isNull(), "changed": before["body"] != F.col("version.body"),
        "last": F.lead("comment_id").over(by_day).isNull()}), f"{work_dir}/versions")

    to_score = F.col("landed_on").isNotNull() & (F.col("new") | F.col("changed"))
    keep = ["comment_id", "landed_on", "version", "new", "changed", "last"]
    scored = model.transform(after.where(to_score).select(*keep, F.col("version.body").alias(classify.TEXT)))
    scored = scored.select(*keep, *[F.col(f"pred_{t}").cast("int").alias(f"pred_{t}") for t in targets])
    steps = scored.unionByName(after.where(~to_score)).withColumns(
        {f"pred_{t}": F.last(f"pred_{t}", ignorenulls=True).over(by_day) for t in targets})
    standing = ~F.col("version.body").isin(GONE)
    steps = steps.withColumns({f"flag_{t}": (F.col(f"pred_{t}") == 1) & standing for t in targets})
    return stored(steps.withColumns({f"was_{t}": F.coalesce(F.lag(f"flag_{t}").over(by_day), F.lit(False))
                                     for t in targets}), f"{work_dir}/steps")


def day_report(steps: DataFrame, flagged_before: dict[str, int]) -> DataFrame:
    """Comments that are new, changed, newly flagged and cleared, per landing day and classifier."""
    per_target = F.inline(F.array(*[F.struct(
        F.lit(t).alias("target"), F.col(f"flag_{t}").alias("flag"), F.col(f"was_{t}").alias("was"),
        F.lit(flagged_before[t]).cast("bigint").alias("start")) for t in TARGETS]))
    counts = steps.where("landed_on is not null").select("landed_on", "new", "changed", per_target).groupBy(
        "landed_on", "target").agg(
        F.count_if("new").alias("n_new"), F.count_if(~F.col("new") & F.col("changed")).alias("n_changed"),
        F.count_if(F.col("flag") & ~F.col("was")).alias("n_raised"),
        F.count_if(F.col("was") & ~F.col("flag")).alias("n_cleared"), F.max("start").alias("start"))
    so_far = Window.partitionBy("target").orderBy("landed_on")
    flagged = F.col("start") + F.sum(F.col("n_raised") - F.col("n_cleared")).over(so_far)
    return counts.withColumn("n_flagged", flagged).drop("start")


def moderate_landings(store: Store, comments: DataFrame, model: PipelineModel) -> DataFrame:
    """Merge the days that landed since the last run into the stored state; returns all days' report.

    The store keeps one row per comment with its current version and flags, and the report of
    each day. A day is taken once, when it is over: days up to the last one taken are left
    alone, so that a rerun changes nothing, and several days at once leave the same rows as
    one by one. A run counts only once its last write, a line in the list of runs, is done;
    what an interrupted run has left is never read.
    """
    spark = store.spark
    last = None
    if store.exists(RUNS):
        last = store.read(RUNS).orderBy(F.desc("day")).first()
    rows = comments.where((F.col("kind") == "comment") & F.col("body").isNotNull())
    if last:
        rows = rows.where(utc_date(F.col("landed_at")) > F.lit(last["day"]))
    newest = rows.agg(F.max(utc_date(F.col("landed_at")))).first()[0]
    if newest is not None:
        run, state, flagged = uuid.uuid4().hex[:12], None, dict.fromkeys(TARGETS, 0)
        if last:
            state = store.read(f"comment_flags_{last['run']}")
            flagged = state.agg(*[F.count_if(f"flag_{t}").alias(t) for t in TARGETS]).first().asDict()
        steps = comment_steps(state, rows, model, f"{store.location}/run-{run}")
        current = steps.where("last").select("comment_id", "version", *[f"{k}_{t}" for t in TARGETS
                                                                      for k in ("pred", "flag")])
        if state is not None:
            current = current.unionByName(state.join(current.select("comment_id"), "comment_id", "left_anti"))
        store.append(REPORT, day_report(steps, flagged).withColumn("run", F.lit(run)))
        store.append(f"comment_flags_{run}", current)
        store.append(RUNS, spark.createDataFrame([(newest, run)], "day date, run string"))
    if not store.exists(REPORT):
        return day_report(comment_steps(None, rows, model, new_work_dir(spark, "no_comments")), dict.fromkeys(TARGETS, 0))
    return store.read(REPORT).join(store.read(RUNS).select("run"), "run", "left_semi").drop("run")


def daily_moderation_run(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Flags raised and cleared per landing day, from a stored state that each day updates.

    All days but the newest are loaded at once, and the newest then as a daily run does.
    """
    model = classifiers(spark, data_dir, model_path)
    comments = comment_nodes(spark, data_dir)
    newest = comments.agg(F.max(utc_date(F.col("landed_at")))).first()[0]
    store = Store(spark, new_work_dir(spark, "moderation"))
    moderate_landings(store, comments.where(utc_date(F.col("landed_at")) < F.lit(newest)), model)
    return moderate_landings(store, comments, model).select(
        "landed_on", "target", "n_new", "n_changed", "n_raised", "n_cleared", "n_flagged")


def labelling_sample(spark: SparkSession, data_dir: str, per_band: int = 50, seed: int = 42,
                     model_path: str | None = None) -> DataFrame:
    """Comments to label by hand, ``per_band`` from each tenth of each classifier's probabilities.

    Which ones depends on ``seed`` and the comments' keys alone. ``weight`` says how many
    comments each drawn one stands for, so that weighted figures hold for all comments.
    Gone and blank texts are left out.
    """
    texts = latest_comment_texts(comment_nodes(spark, data_dir)).where(
        ~F.col("body").isin(GONE) & F.col("body").rlike(r"(?U)\S"))
    band = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    scored = stored(classify.score(classifiers(spark, data_dir, model_path), texts, "body", ["comment_id"]).select(
        "target", "comment_id", band.alias("band"), "probability"), f"{new_work_dir(spark, 'labelling')}/scores")
    sizes = scored.groupBy("target", "band").agg(F.count("*").alias("n"))
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col("comment_id")))
    drawn = ranked(scored, ["target", "band"], [order, F.col("comment_id")]).where(F.col("rank") <= per_band)
    return drawn.join(sizes, ["target", "band"]).join(texts, "comment_id").select(
        "target", "comment_id", "post_id", "body", "band", "probability",
        (F.col("n") / F.least("n", F.lit(per_band))).alias("weight"))


def repeat_offenders(spark: SparkSession, data_dir: str, least: int = 2, model_path: str | None = None) -> DataFrame:
    """Authors with at least ``least`` flagged comments per classifier, removed comments included.

    A comment is judged by its last text before it was deleted or removed. ``n_gone`` counts the
    flagged comments that are gone by now.
    """
    there = F.col("body").isNotNull() & ~F.col("body").isin(GONE)
    order = ["fetched_at", "landed_at", "feed"]
    comments = comment_nodes(spark, data_dir).where("kind = 'comment'").groupBy("comment_id").agg(
        F.max(F.when(there, F.struct(*order, "post_id", "created", "body"))).alias("text"),
        F.max(F.struct(*order, F.coalesce(F.col("body").isin(GONE), F.lit(False)).alias("gone"))).alias("latest"))
    authors = load_table(spark, data_dir, "comment_authors").where("author is not null")
    texts = comments.where("text is not null").join(authors, "comment_id").select(
        "author", "text.post_id", "text.created", "text.body", "latest.gone")
    scored = classify.score(classifiers(spark, data_dir, model_path), texts, "body",
                            ["author", "post_id", "created", "gone"])
    flagged = F.col("prediction") == 1
    created = F.when(flagged, instant("created"))
    out = scored.groupBy("author", "target").agg(
        F.count("*").alias("n_scored"), F.count_if(flagged).alias("n_flagged"),
        F.count_distinct(F.when(flagged, F.col("post_id"))).alias("n_posts"),
        F.count_if(flagged & F.col("gone")).alias("n_gone"), F.min(created).alias("first_flagged"),
        F.max(created).alias("last_flagged")).where(F.col("n_flagged") >= least)
    return out.select("author", "target", "n_scored", "n_flagged", (F.col("n_flagged") / F.col("n_scored"))
                      .alias("flagged_share"), "n_posts", "n_gone", "first_flagged", "last_flagged")


def _coverage(terms: DataFrame, vocabulary: DataFrame, by: list[str]) -> DataFrame:
    """Share of the terms that are in the vocabulary, per group; ``terms`` has one row per term and group."""
    counts = terms.groupBy(*by, "term").agg(F.count("*").alias("n"))
    known = vocabulary.select("term", F.lit(True).alias("known"))
    return counts.join(known, "term", "left").groupBy(*by).agg(
        (F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)) / F.sum("n")).alias("term_coverage"))


def classifier_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean probability and vocabulary coverage of comments, beside those of held-out texts.

    A growing distance means that comments are no longer written as the training texts were.
    Weeks start on Monday, UTC; comments without a creation time form a week of their own.
    """
    trained = train_and_save(spark, data_dir)
    vocabulary = spark.read.parquet(trained.vocab_path)
    rows = comment_nodes(spark, data_dir).where((F.col("kind") == "comment") & F.col("body").isNotNull())
    texts = rows.groupBy("comment_id").agg(F.max(F.struct("fetched_at", "landed_at", "post_id", "body", "created"))
                                           .alias("v")).select(
        week_start(utc_date(instant("v.created"))).alias("week"), "v.body")
    weekly = classify.score(trained.model(), texts, "body", ["week"]).groupBy("week", "target").agg(
        F.count("*").alias("n_comments"), F.avg("probability").alias("mean_probability"))
    terms = features.with_tokens(texts, "body").select("week", F.explode("terms").alias("term"))
    coverage = _coverage(terms, vocabulary, ["week"]).withColumnRenamed("week", "covered_week")

    heldout = spark.read.parquet(trained.features_path).where("split = 'test'")
    for stage in trained.model().stages[-len(TARGETS):]:
        heldout = stage.transform(heldout)
    probability = F.inline(F.array(*[F.struct(F.lit(t).alias("target"), F.element_at(classify.vector_to_array(
        f"prob_{t}"), 2).alias("p")) for t in TARGETS]))
    expected = heldout.select(probability).groupBy("target").agg(F.avg("p").alias("heldout_probability"))
    test_terms = spark.read.parquet(trained.terms_path).where("split = 'test'").select(
        F.lit(0).alias("all"), F.explode(classify.TERMS).alias("term"))
    share = _coverage(test_terms, vocabulary, ["all"]).first()
    return weekly.join(coverage, F.col("week").eqNullSafe(F.col("covered_week")), "left").join(
        expected, "target", "left").select(
        "week", "target", "n_comments", "mean_probability", "term_coverage", "heldout_probability",
        F.lit(share["term_coverage"] if share else None).cast("double").alias("heldout_coverage"))
