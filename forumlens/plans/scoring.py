"""Jobs that apply the saved classifiers to fetched comments."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.timefmt import instant, utc_date, week_start
from forumlens.operators import classify
from forumlens.operators import landings as L
from forumlens.session import new_work_dir
from forumlens.sources.tables import annotated_tweets, comment_nodes, listings


def train_and_save(spark: SparkSession, data_dir: str) -> classify.TrainedClassifiers:
    """Fit both classifiers on the labelled texts' training split and save them."""
    return classify.train_classifiers(spark, annotated_tweets(spark, data_dir),
                                      new_work_dir(spark, "classifiers"))


def classifiers(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """The classifiers saved under ``model_path``; without a path, new ones are trained and saved."""
    return PipelineModel.load(model_path or train_and_save(spark, data_dir).model_path)


def latest_comment_texts(comments: DataFrame) -> DataFrame:
    """Per comment_id, the latest version (fetched_at, then landed_at) with a body."""
    rows = comments.where((F.col("kind") == "comment") & F.col("body").isNotNull())
    return L.latest_by(rows, ["comment_id"], [F.col("fetched_at"), F.col("landed_at")],
                       ["post_id", "body"])


def score_comment_texts(model: PipelineModel, texts: DataFrame, keep: list[str]) -> DataFrame:
    return classify.score(model, texts, "body", keep).select(
        *keep, "target", "prediction", "probability", "log_odds")


def score_comments(spark: SparkSession, data_dir: str,
                   model_path: str | None = None) -> DataFrame:
    """Both saved classifiers applied to the latest text of every comment.

    ``model_path`` names classifiers saved earlier; without it new ones are
    trained, saved and loaded back. The scored table is written and returned as
    read back.
    """
    model = classifiers(spark, data_dir, model_path)
    texts = latest_comment_texts(comment_nodes(spark, data_dir))
    path = f"{new_work_dir(spark, 'scored_comments')}/scores"
    score_comment_texts(model, texts, ["comment_id", "post_id"]).write.parquet(path)
    return spark.read.parquet(path)


def thread_flags(scored: DataFrame) -> DataFrame:
    return scored.groupBy("post_id", "target").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("prediction") == 1).alias("n_flagged"),
        F.avg("probability").alias("mean_probability"),
    ).withColumn("flagged_share", F.col("n_flagged") / F.col("n_scored"))


def scored_thread_summary(spark: SparkSession, data_dir: str,
                          model_path: str | None = None) -> DataFrame:
    """Per post and classifier: comments scored, flagged, and mean probability."""
    return thread_flags(score_comments(spark, data_dir, model_path)).select(
        "post_id", "target", "n_scored", "n_flagged", "flagged_share", "mean_probability")


def flagged_posts_top(spark: SparkSession, data_dir: str, top: int = 20,
                      min_scored: int = 20,
                      model_path: str | None = None) -> DataFrame:
    """The listed posts whose comment sections each classifier flags most."""
    flags = thread_flags(score_comments(spark, data_dir, model_path)).where(
        F.col("n_scored") >= min_scored)
    posts = L.latest_by(listings(spark, data_dir), ["id"],
                        [F.col("fetched_at"), F.col("landed_at")], ["title", "subreddit"])
    ranked = L.ranked(flags, ["target"], [F.desc("flagged_share"), F.desc("n_scored"),
                                           F.asc("post_id")])
    best = ranked.where(F.col("rank") <= top)
    return best.join(posts.withColumnRenamed("id", "post_id"), "post_id", "left").select(
        "target", "rank", "post_id", "title", "subreddit", "n_scored", "flagged_share")


def flagged_share_trend(spark: SparkSession, data_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """Weekly share of comments each classifier flags, per community.

    Each comment is scored once (its latest text) and counted in the UTC week
    (starting Monday) of its creation, under the community of its post (null
    when the post was never listed). Shows whether moderation load is rising.
    """
    model = classifiers(spark, data_dir, model_path)
    rows = comment_nodes(spark, data_dir).where(
        (F.col("kind") == "comment") & F.col("body").isNotNull())
    texts = L.latest_by(rows, ["comment_id"], [F.col("fetched_at"), F.col("landed_at")],
                        ["post_id", "body", "created"])
    scored = classify.score(model, texts, "body", ["comment_id", "post_id", "created"])
    posts = listings(spark, data_dir).groupBy("id").agg(F.min("subreddit").alias("subreddit"))
    created_day = utc_date(instant("created"))
    out = (scored.join(posts, scored.post_id == posts.id, "left")
           .groupBy("subreddit", week_start(created_day).alias("week"), "target")
           .agg(F.count(F.lit(1)).alias("n_scored"),
                F.count_if(F.col("prediction") == 1).alias("n_flagged")))
    return out.withColumn("flagged_share", F.col("n_flagged") / F.col("n_scored"))


def flag_propagation(spark: SparkSession, data_dir: str,
                     model_path: str | None = None) -> DataFrame:
    """Are replies to a flagged comment flagged more often than other replies?

    Every comment is scored once on its latest text, and linked to its parent
    by the parent_id of its latest version. Per target, over replies whose
    parent was scored too: how many answer a flagged or an unflagged parent,
    and the share of each group that is flagged itself.
    """
    model = classifiers(spark, data_dir, model_path)
    rows = comment_nodes(spark, data_dir).where(
        (F.col("kind") == "comment") & F.col("body").isNotNull())
    texts = L.latest_by(rows, ["comment_id"], [F.col("fetched_at"), F.col("landed_at")],
                        ["post_id", "parent_id", "body"])
    scored = classify.score(model, texts, "body", ["comment_id", "parent_id"]).select(
        "comment_id", "parent_id", "target", "prediction")
    parents = scored.select(F.col("comment_id").alias("parent_id"), "target",
                            F.col("prediction").alias("parent_flag"))
    pairs = scored.where(F.col("parent_id").isNotNull()).join(parents, ["parent_id", "target"])
    return pairs.groupBy("target", F.col("parent_flag").alias("parent_flagged")).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(F.col("prediction") == 1).alias("n_flagged"),
    ).withColumn("flagged_share", F.col("n_flagged") / F.col("n_replies"))


def heated_reply_chains(spark: SparkSession, data_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """The deepest reply chain of each thread, with its flagged share per classifier.

    Reply links come from each comment's latest version; the chain runs from
    the thread's deepest resolved comment (ties: smallest comment_id) up to its
    top-level comment. Every comment on it is scored once on its latest text
    (comments without text are not scored). One row per post and target:
    chain_length, n_scored, n_flagged and flagged_share.
    """
    from forumlens.operators.threads import resolve_ancestry, thread_nodes

    nodes = comment_nodes(spark, data_dir)
    tree = resolve_ancestry(spark, thread_nodes(nodes), new_work_dir(spark, "chains"))
    resolved = tree.where(F.col("depth").isNotNull())
    pick = resolved.groupBy("post_id").agg(F.min(F.struct(
        (-F.col("depth")).alias("neg_depth"), F.col("comment_id"), F.col("ancestors"))).alias("c"))
    chain = pick.select("post_id", (-F.col("c.neg_depth")).alias("chain_length"),
                        F.explode(F.concat(F.array("c.comment_id"), F.col("c.ancestors")))
                        .alias("comment_id"))
    model = classifiers(spark, data_dir, model_path)
    texts = latest_comment_texts(nodes).select("comment_id", "body")
    scored = classify.score(model, texts.join(chain.select("comment_id"), "comment_id",
                                              "left_semi"), "body", ["comment_id"])
    out = chain.join(scored.select("comment_id", "target", "prediction"), "comment_id")
    return out.groupBy("post_id", "target").agg(
        F.max("chain_length").cast("int").alias("chain_length"),
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("prediction") == 1).alias("n_flagged"),
    ).withColumn("flagged_share", F.col("n_flagged") / F.col("n_scored"))


WILSON_Z = 1.96  # two-sided 95% normal quantile


def community_flag_ranking(spark: SparkSession, data_dir: str, min_scored: int = 20,
                           model_path: str | None = None) -> DataFrame:
    """Communities ranked by how much of their discussion each classifier flags.

    Each comment is scored once on its latest text and belongs to the
    community of its post (comments of never-listed posts are left out).
    Communities with at least ``min_scored`` scored comments are ranked per
    target by the lower bound of the 95% Wilson interval of their flagged
    share (ties by community name), so a small community does not lead on a
    lucky handful of comments.
    """
    scored = score_comments(spark, data_dir, model_path)
    posts = listings(spark, data_dir).groupBy("id").agg(F.min("subreddit").alias("subreddit"))
    per = (scored.join(posts, scored.post_id == posts.id)
           .groupBy("subreddit", "target")
           .agg(F.count(F.lit(1)).alias("n_scored"),
                F.count_if(F.col("prediction") == 1).alias("n_flagged"))
           .where(F.col("n_scored") >= min_scored))
    n, p, z = F.col("n_scored"), F.col("n_flagged") / F.col("n_scored"), F.lit(WILSON_Z)
    denom = 1 + z * z / n
    centre = (p + z * z / (2 * n)) / denom
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / denom
    out = per.select("subreddit", "target", "n_scored", "n_flagged", p.alias("flagged_share"),
                     (centre - half).alias("wilson_low"), (centre + half).alias("wilson_high"))
    ranked = L.ranked(out, ["target"], [F.desc("wilson_low"), F.asc("subreddit")])
    return ranked.select("target", "rank", "subreddit", "n_scored", "n_flagged", "flagged_share",
                         "wilson_low", "wilson_high")
