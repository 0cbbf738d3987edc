"""Approximate summaries of the comment text, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.text import tokens, without_stop_words
from forumlens.operators import landings as L
from forumlens.operators.components import connected_components, stored
from forumlens.operators.sketches import jaccard, minhash_buckets, misra_gries
from forumlens.session import new_work_dir
from forumlens.sources.tables import comment_nodes

GONE = ["[deleted]", "[removed]"]


def _bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_nodes(spark, data_dir).where(
        (F.col("kind") == "comment") & F.col("body").isNotNull())


def _latest_bodies(spark: SparkSession, data_dir: str, payload: list[str]) -> DataFrame:
    rows = comment_nodes(spark, data_dir).where(F.col("kind") == "comment")
    return L.latest_by(rows, ["comment_id"], [F.col("fetched_at"), F.col("landed_at")], payload)


def approx_distinct_terms(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct words per snapshot day by HyperLogLog++ (relative error ``rsd``)."""
    words = _bodies(spark, data_dir).select("snapshot_date", F.explode(tokens("body")).alias("t"))
    return words.groupBy("snapshot_date").agg(
        F.approx_count_distinct("t", rsd).cast("double").alias("n_terms_estimate"),
        F.count(F.lit(1)).alias("n_tokens"))


def approx_length_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of comment length per feed.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most 1/accuracy of the group's count.
    """
    rows = comment_nodes(spark, data_dir).where(F.col("kind") == "comment").withColumn(
        "length", F.char_length("body"))
    # The length is taken before the latest version is chosen, so only an
    # integer travels through that shuffle, not the comment text.
    latest = L.latest_by(rows, ["comment_id"], [F.col("fetched_at"), F.col("landed_at")],
                         ["feed", "length"]).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    out = latest.groupBy("feed").agg(F.count(F.lit(1)).alias("n_comments"), q.alias("q"))
    return out.select("feed", "n_comments", *[F.col("q")[i].cast("double").alias(name)
                                              for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_terms(spark: SparkSession, data_dir: str, support: float = 0.002,
                     error: float = 0.0005) -> DataFrame:
    """Words making up at least ``support`` of all tokens, in one bounded pass.

    Misra-Gries summaries with 1/error counters per partition undercount any
    word by less than ``error`` of all tokens and never overcount, so every
    word at ``support + error`` or more is reported and none below ``support``.
    """
    terms = _bodies(spark, data_dir).select(
        F.explode(without_stop_words(tokens("body"))).alias("term"))
    k = int(1 / error)
    path = f"{new_work_dir(spark, 'top_terms')}/summaries"
    misra_gries(terms, "term", k).write.parquet(path)
    summaries = spark.read.parquet(path)
    total = summaries.where(F.col("term").isNull()).agg(F.sum("count")).first()[0] or 0
    merged = summaries.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.sum("count").cast("double").alias("est_count"))
    return merged.where(F.col("est_count") >= F.lit(support * total))


def _distinct_sets(latest: DataFrame, min_words: int, work: str) -> tuple[DataFrame, DataFrame]:
    """The word sets of comments: (comment_id, print) per comment, and each distinct set once as
    (id, print, words, first, n), with its smallest comment_id and the number of its comments."""
    words = F.array_sort(F.array_distinct(tokens("body")))
    sets = stored(latest.where(~F.col("body").isin(GONE)).select("comment_id", words.alias("words")).where(
        F.size("words") >= min_words).withColumn("print", F.unhex(F.sha2(F.array_join("words", " "), 256))),
        f"{work}/sets")
    nodes = stored(sets.groupBy("print").agg(F.first("words").alias("words"), F.min("comment_id").alias("first"),
                                             F.count(F.lit(1)).alias("n"))
                   .withColumn("id", F.monotonically_increasing_id()), f"{work}/nodes")
    return sets.select("comment_id", "print"), nodes


def _shared_buckets(nodes: DataFrame, bands: int, rows: int, work: str) -> DataFrame:
    """(id, size, bucket) of the MinHash buckets that hold more than one set.

    Most buckets hold one, so only their numbers are counted before the rest is written.
    """
    keyed = minhash_buckets(nodes, "id", "words", bands, rows)
    repeated = stored(keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"),
                      f"{work}/repeated")
    return stored(keyed.join(repeated, "bucket", "left_semi").select("id", "size", "bucket"), f"{work}/buckets")


def _similar(nodes: DataFrame, pairs: DataFrame, threshold: float, folder: str) -> DataFrame:
    """(a, b, jaccard) of the pairs (id, size, other, other_size) whose word sets are similar enough.

    Sizes rule out most pairs of unlike sets, and only sets that stand in a pair are read for the rest.
    """
    pairs = stored(pairs.where(F.least("size", "other_size") >= threshold * F.greatest("size", "other_size")).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct(), f"{folder}-pairs")
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{folder}-ids")
    texts = stored(nodes.select("id", "words").join(paired, "id", "left_semi"), f"{folder}-words")
    return stored(pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b").select(
        "a", "b", jaccard(F.col("left"), F.col("right")).alias("jaccard")).where(F.col("jaccard") >= threshold), folder)


def near_duplicate_comments(spark: SparkSession, data_dir: str, threshold: float = 0.8,
                            bands: int = 36, rows: int = 10, min_words: int = 5) -> DataFrame:
    """Pairs of comments whose word sets have Jaccard similarity >= ``threshold``.

    Comments with identical word sets count as one set, so copies never enter the
    MinHash step. Two sets at similarity s share one of ``bands`` buckets of ``rows``
    MinHash values with probability 1 - (1 - s^rows)^bands: 0.98 at s = 0.8 and more
    than 0.9999 at s = 0.9 for the defaults, but 0.0002 at s = 0.3, which unrelated
    comments reach by their common words. Every pair found is checked with its exact
    Jaccard, so no pair below the threshold is reported.
    """
    work = new_work_dir(spark, "near_duplicates")
    comments, nodes = _distinct_sets(_latest_bodies(spark, data_dir, ["body"]), min_words, work)
    keyed = _shared_buckets(nodes, bands, rows, work)
    near = keyed.join(keyed.toDF("other", "other_size", "bucket"), "bucket").where("id < other")
    prints = nodes.select("id", "print")
    close = _similar(nodes, near, threshold, f"{work}/close").join(prints.toDF("a", "print_a"), "a").join(
        prints.toDF("b", "print_b"), "b")
    left, right = comments.toDF("comment_a", "print_a"), comments.toDF("comment_b", "print_b")
    same = left.join(right, F.col("print_a") == F.col("print_b")).where("comment_a < comment_b").select(
        "comment_a", "comment_b", F.lit(1.0).alias("jaccard"))
    return same.union(close.join(left, "print_a").join(right, "print_b").select(
        F.least("comment_a", "comment_b"), F.greatest("comment_a", "comment_b"), "jaccard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str, threshold: float = 0.8, bands: int = 36,
                          rows: int = 10, min_words: int = 5, leaders: int = 8) -> DataFrame:
    """One row per comment with its group of nearly equal word sets.

    Comments with equal sets are one node, however often a text was copied.
    Nodes that share a MinHash bucket are first compared with up to ``leaders``
    nodes of that bucket, which joins most of a large group. Those of a
    bucket that are still apart are then compared with each other, so that many
    small groups with much text in common are found as well. Every link is
    checked exactly. ``group_id`` is the group's smallest comment_id.
    """
    comments = comment_nodes(spark, data_dir).where(F.col("kind") == "comment")
    latest = L.latest_by(comments, ["comment_id"], [L.newest_first("fetched_at"), L.newest_first("landed_at"),
                                                    F.col("feed")], ["body"], largest=False)
    work = new_work_dir(spark, "near_duplicate_groups")
    comments, nodes = _distinct_sets(latest, min_words, work)
    keyed = _shared_buckets(nodes, bands, rows, work)

    seat = F.pmod(F.xxhash64("id", "bucket"), F.lit(leaders))
    heads = keyed.groupBy("bucket", seat.alias("seat")).agg(F.min(F.struct("id", "size")).alias("head")).select(
        "bucket", F.col("head.id").alias("other"), F.col("head.size").alias("other_size"))
    led = _similar(nodes, keyed.join(heads, "bucket").where("id != other"), threshold, f"{work}/led").select("a", "b")
    parts = stored(keyed.join(connected_components(spark, led), "id", "left").select(
        "bucket", "id", "size", F.coalesce("component", "id").alias("part")), f"{work}/parts")
    others = parts.toDF("bucket", "other", "other_size", "other_part")
    apart = parts.join(others, "bucket").where("id < other and part != other_part")
    groups = connected_components(spark, led.union(
        _similar(nodes, apart, threshold, f"{work}/rest").select("a", "b")))
    named = stored(nodes.drop("words").join(groups, "id", "left").select(
        "print", "first", "n", F.coalesce("component", "id").alias("part")), f"{work}/named")
    sizes = named.groupBy("part").agg(F.min("first").alias("group_id"), F.sum("n").alias("group_size"))
    return comments.join(named.join(sizes, "part"), "print").select("comment_id", "group_id", "group_size")
