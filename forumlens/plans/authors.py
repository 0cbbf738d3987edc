"""Jobs on who replies to whom."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.components import stored
from forumlens.session import new_work_dir
from forumlens.sources.tables import comment_nodes, load_table

#: Share of its influence that an author passes on to those they reply to.
DAMPING = 0.85
#: Steps of influence between two writes, which keep plans and recovery short.
STEPS = 4


def reply_pairs(comments: DataFrame, authors: DataFrame) -> DataFrame:
    """How often each author replied to each other one: (sender, receiver, n).

    A reply is linked by the parent of its latest version. Comments without a known author,
    and replies to oneself, don't count.
    """
    latest = F.max(F.struct("fetched_at", "landed_at", "feed", "parent_id")).alias("latest")
    nodes = comments.where("kind = 'comment'").groupBy("comment_id").agg(latest)
    known = nodes.join(authors.where("author is not null"), "comment_id").select(
        "comment_id", "latest.parent_id", "author")
    parents = known.select(F.col("comment_id").alias("parent_id"), F.col("author").alias("receiver"))
    return known.join(parents, "parent_id").where("author != receiver").groupBy(
        F.col("author").alias("sender"), "receiver").agg(F.count("*").alias("n"))


def _received(shares: DataFrame, known: DataFrame) -> DataFrame:
    """(author, received): what all senders pass on, given what some of them received."""
    return shares.join(known, F.col("sender") == F.col("author"), "left").groupBy(F.col("receiver").alias("author")).agg(
        F.sum((1 + F.coalesce("received", F.lit(0.0))) * F.col("share")).alias("received"))


def influence(spark: SparkSession, pairs: DataFrame, authors: DataFrame, precision: float = 1e-9) -> DataFrame:
    """Each author's share of all influence: (author, influence), summing to 1.

    Authors pass on ``DAMPING`` of their influence to those they reply to, in proportion to their
    replies; the rest, and all of those who never reply, goes to everyone alike. What everyone
    gets is the same for all, so influence is in proportion to one unit per author plus what is
    received from others. Each step lets it travel one reply further; what a step adds shrinks at
    least by ``DAMPING``, and the steps end when the rest is below ``precision``.

    Only replies to authors who reply themselves matter until then. They are kept dealt by sender,
    so that a step moves no more than one sum per receiver; the others take part in the last step.
    """
    work = new_work_dir(spark, "influence")
    names = stored(authors.select("author", F.monotonically_increasing_id().alias("id")), f"{work}/names")
    sent = pairs.groupBy("sender").agg(F.sum("n").alias("sent")).join(
        names.toDF("sender", "from"), "sender")
    shares = stored(pairs.join(sent, "sender").join(names.toDF("receiver", "to"), "receiver").select(
        F.col("from").alias("sender"), F.col("to").alias("receiver"),
        (DAMPING * F.col("n") / F.col("sent")).alias("share")), f"{work}/shares")
    senders = shares.select(F.col("sender").alias("receiver")).distinct()
    inner = shares.join(senders, "receiver", "left_semi").select("sender", "receiver", "share").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "sender").persist(StorageLevel.DISK_ONLY)
    inner.count()  # Plans know how kept rows are dealt only once they are there.
    count = names.count()
    known = spark.createDataFrame([], "author long, received double")
    before, turn = 0.0, 0
    while True:
        turn += 1
        for _ in range(STEPS):
            known = _received(inner, known)
        known = stored(known, f"{work}/{turn}")
        total = known.agg(F.sum("received")).first()[0] or 0.0
        # The last step added no more than the mean of these steps.
        if (total - before) / STEPS * DAMPING / (1 - DAMPING) <= precision * (count + total):
            break
        before = total
    inner.unpersist()
    received = stored(_received(shares, known), f"{work}/received")
    total = count + (received.agg(F.sum("received")).first()[0] or 0.0)
    return names.join(received.toDF("id", "received"), "id", "left").select(
        "author", ((1 + F.coalesce("received", F.lit(0.0))) / F.lit(total)).alias("influence"))


def author_reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors who sent or received replies, with their partners and their influence."""
    pairs = stored(reply_pairs(comment_nodes(spark, data_dir), load_table(spark, data_dir, "comment_authors")),
                   f"{new_work_dir(spark, 'replies')}/pairs")
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("sender").alias("author"), F.col("receiver").alias("partner"), F.col("n").alias("sent"),
                 F.lit(0).cast("bigint").alias("received")),
        F.struct(F.col("receiver").alias("author"), F.col("sender").alias("partner"),
                 F.lit(0).cast("bigint").alias("sent"), F.col("n").alias("received")))))
    authors = ends.groupBy("author", "partner").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    authors = authors.groupBy("author").agg(F.sum("sent").alias("n_sent"), F.sum("received").alias("n_received"),
                                            F.count("*").alias("n_partners"))
    return authors.join(influence(spark, pairs, authors), "author").select(
        "author", "n_sent", "n_received", "n_partners", "influence")
