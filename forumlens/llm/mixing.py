"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words: the corpus total is shared by
weight, no source may exceed ``max_copies`` times its own size, and what a
capped source cannot use goes to the others by weight. Each document of a
source then has the same expected number of copies, target over size. Lined up
within the source, documents add these expectations up; starting from one
random offset, a copy is emitted for every whole number the running sum passes.

Documents are lined up by size class, so long and short ones are taken in
proportion. The running sum needs only each document's place in that line: the
place inside a small chunk (source, size class, hash slot) plus the number of
documents in earlier chunks, so a source holding most rows is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.sources.tables import load_table

#: Hash slots per source and size class.
SLOTS = 256


def word_count(text):
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source", ((F.row_number().over(order) - 1) % 3 + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: float = 3.0) -> DataFrame:
    """Target words per source: (source, source_size, target).

    ``sizes`` holds one row (source, source_size) per source, ``weights`` one
    row (source, weight). The total is shared as ``level * weight``, and no
    source gets more than its cap of ``max_copies`` times its size. Going up
    by cap over weight, the level that is left after the earlier caps rises
    while sources are capped and falls afterwards, so its maximum is the level
    for all uncapped ones. Sources without a positive weight get target 0.
    """
    w = weights.select(F.col("source").alias("_s"), F.col("weight").alias("_w"))
    rows = sizes.join(w, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", F.greatest(F.coalesce("_w", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    rows = rows.withColumn("cap", F.when(F.col("weight") > 0, max_copies * F.col("source_size"))
                           .otherwise(0.0))
    everything = Window.partitionBy()
    line = Window.orderBy(F.expr("cap / nullif(weight, 0)").asc_nulls_first(),
                          F.col("source").asc_nulls_last())
    earlier = F.sum("cap").over(line.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weight").over(line.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything)
                                     - F.coalesce(earlier, F.lit(0.0))) / F.nullif(rest, F.lit(0.0)))
    return rows.select("source", "source_size", F.least(
        "cap", F.coalesce(F.max("level").over(everything), F.lit(0.0)) * F.col("weight")).alias("target"))


def systematic_copies(docs: DataFrame, weigh=repeating_weights, keep: list[str] | None = None,
                      max_copies: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weigh`` turns the
    frame of distinct sources into (source, weight). Returns one row per input
    row: ``row`` (a struct of the ``keep`` columns, all by default), ``size``,
    ``source_size``, ``target`` and ``copies``. A null text has size 0, a null
    source is a source of its own, and equal seeds give equal results.
    """
    size = word_count(F.col("text"))
    name = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "source"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
        F.col("doc_id").alias("_id"), name.alias("_source"), size.alias("size"))
    rows = rows.withColumns({"_class": F.floor(4 * F.log2(F.col("size") + 1)),
                             "_slot": F.pmod(F.xxhash64("_id"), F.lit(SLOTS))})
    chunk = ["_source", "_class", "_slot"]
    chunks = rows.groupBy(*chunk).agg(F.count("*").alias("_n"), F.sum("size").alias("_words"))
    sizes = chunks.groupBy("_source").agg(F.sum("_words").alias("source_size")).select(
        F.when(F.col("_source") != "", F.expr("substring(_source, 2)")).alias("source"), "source_size")
    targets = source_targets(sizes, weigh(sizes.select("source")), float(max_copies)).select(
        F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "source")).alias("_source"),
        "source_size", "target")
    line = Window.partitionBy("_source").orderBy("_class", "_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = chunks.select(*chunk, F.coalesce(F.sum("_n").over(line), F.lit(0)).alias("_before")).join(
        targets, "_source")
    inside = Window.partitionBy(*chunk).orderBy("size", "_id")
    rows = rows.withColumn("_place", F.row_number().over(inside)).join(placed, chunk)
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 52)) / float(1 << 52)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    place = F.col("_before") + F.col("_place")
    crossed = F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1))
    return rows.select("row", "size", "source_size", "target",
                       F.least(crossed, F.lit(max_copies)).cast("long").alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it."""
    taken = systematic_copies(docs, **options).where(F.col("copies") > 0)
    copies = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
    return copies.select("row.*")


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the table ``documents``, how many of its words the mix takes.

    Returns doc_id, size, source_size, target (of its source) and taken.
    """
    docs = load_table(spark, data_dir, "documents")
    return systematic_copies(docs, keep=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
