"""Jobs on the shape of comment threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.threads import resolve_ancestry, thread_nodes
from forumlens.session import new_work_dir
from forumlens.sources.tables import comment_nodes


def _ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = thread_nodes(comment_nodes(spark, data_dir))
    return resolve_ancestry(spark, nodes, new_work_dir(spark, "threads"))


def comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply depth of every comment and the top-level comment it descends from."""
    return _ancestry(spark, data_dir).select("comment_id", "post_id", "depth", "root_id")


def thread_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and shape of each post's comment forest."""
    tree = _ancestry(spark, data_dir)
    roots = (tree.where(F.col("root_id").isNotNull()).groupBy("post_id", "root_id")
             .agg(F.count(F.lit(1)).alias("n")).groupBy("post_id")
             .agg(F.max("n").alias("largest_root_size")))
    shape = tree.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_if(F.col("parent_id").isNull()).alias("n_top_level"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_if(F.col("depth").isNull()).alias("n_unresolved"))
    more = (comment_nodes(spark, data_dir).where(F.col("kind") == "more")
            .groupBy("post_id").agg(F.count_distinct("comment_id").alias("n_placeholders")))
    out = shape.join(more, "post_id", "left").join(roots, "post_id", "left")
    return out.select("post_id", "n_comments", "n_top_level", "max_depth", "n_unresolved",
                      F.coalesce("n_placeholders", F.lit(0)).cast("bigint").alias("n_placeholders"),
                      F.coalesce("largest_root_size", F.lit(0)).cast("bigint")
                      .alias("largest_root_size"))


def reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and total replies of each comment that has any."""
    tree = _ancestry(spark, data_dir)
    direct = tree.where(F.col("parent_id").isNotNull()).groupBy(
        F.col("parent_id").alias("comment_id")).agg(F.count(F.lit(1)).alias("n_replies"))
    below = tree.select(F.explode("ancestors").alias("comment_id")).groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("n_descendants"))
    nodes = tree.select("comment_id", "post_id")
    return nodes.join(direct, "comment_id").join(below, "comment_id").select(
        "comment_id", "post_id", "n_replies", "n_descendants")
