"""Reply trees: depth, root and ancestors of every comment, at any depth.

A reply tree has no fixed depth, so ancestry is found by pointer jumping:
every node keeps a pointer to the farthest ancestor found so far and the path
to it, and each round replaces the pointer by that ancestor's own pointer. A
chain of length d is resolved in about log2(d) rounds, each one join of the
unresolved nodes with all nodes. Every round is written to the shared work
folder, which keeps the lineage (and the recovery work after a lost executor)
short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import landings as L

MAX_ROUNDS = 64


def thread_nodes(comments: DataFrame) -> DataFrame:
    """Distinct comments (kind 'comment') with post and parent of their latest version."""
    rows = comments.where(F.col("kind") == "comment")
    return L.latest_by(rows, ["comment_id"], [F.col("fetched_at"), F.col("landed_at")],
                       ["post_id", "parent_id"])


def resolve_ancestry(spark: SparkSession, nodes: DataFrame, work_dir: str,
                     max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Add ``ancestors`` (parent first, known nodes only), ``depth`` and ``root_id``.

    ``depth`` is 1 for a node without parent. A node whose chain reaches an
    unknown parent or runs into a loop gets null depth and root; its
    ``ancestors`` still lists the known nodes above it (each once).

    Each round writes only the nodes it advanced, partitioned by state, so a
    settled node is written once; the lookup side of a round is every settled
    part so far plus the open nodes.
    """
    recs = nodes.select(
        "comment_id", "post_id", "parent_id",
        F.col("parent_id").alias("up"),
        F.when(F.col("parent_id").isNull(), F.array().cast("array<string>"))
         .otherwise(F.array("parent_id")).alias("path"),
        F.when(F.col("parent_id").isNull(), F.lit("done")).otherwise(F.lit("open")).alias("state"))
    path = f"{work_dir}/ancestry"

    def write_round(df: DataFrame, i: int):
        df.write.partitionBy("state").parquet(f"{path}/round_{i}")
        part = spark.read.schema(recs.schema).parquet(f"{path}/round_{i}")
        return part.where(F.col("state") != "open"), part.where(F.col("state") == "open")

    settled, current = write_round(recs, 0)
    for i in range(1, max_rounds + 1):
        if current.isEmpty():
            break
        a = current.alias("a")
        b = settled.unionByName(current).select("comment_id", "up", "path", "state").alias("b")
        j = a.join(b, F.col("a.up") == F.col("b.comment_id"), "left")
        missing = F.col("b.comment_id").isNull()
        known_path = F.slice(F.col("a.path"), 1, F.size(F.col("a.path")) - 1)
        path_col = F.when(missing, known_path).otherwise(F.concat(F.col("a.path"), F.col("b.path")))
        # A node that meets itself on its way up sits on a loop: it can never
        # reach a top-level comment, so it is settled as unresolved at once.
        looped = F.array_contains(path_col, F.col("a.comment_id"))
        stepped = j.select(
            "a.comment_id", "a.post_id", "a.parent_id",
            F.when(F.col("b.state") == "open", F.col("b.up")).alias("up"),
            F.when(looped, F.array_remove(F.array_distinct(path_col), F.col("a.comment_id")))
             .otherwise(path_col).alias("path"),
            F.when(missing | looped, F.lit("broken")).otherwise(F.col("b.state")).alias("state"))
        new_settled, current = write_round(stepped, i)
        settled = settled.unionByName(new_settled)
    if not current.isEmpty():
        raise RuntimeError(f"reply chains still open after {max_rounds} rounds")
    recs = settled
    done = F.col("state") == "done"
    return recs.select(
        "comment_id", "post_id", "parent_id",
        # A chain into a loop may have gone round it several times.
        F.when(done, F.col("path")).otherwise(F.array_distinct("path")).alias("ancestors"),
        F.when(done, F.size("path") + 1).cast("int").alias("depth"),
        F.when(done, F.when(F.size("path") == 0, F.col("comment_id"))
         .otherwise(F.element_at("path", -1))).alias("root_id"))
