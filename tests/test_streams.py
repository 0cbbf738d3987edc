"""Stream laws: reruns and re-landed files add nothing; late old landings lose."""

from collections import Counter

from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.session import new_work_dir
from forumlens.sources import snapshots
from forumlens.sources.collections import Store
from forumlens.sources.tables import comment_nodes, listings
from forumlens.streaming import ingest


def _counts(df):
    return Counter((r.collection, r.snapshot_date, r.n_rows) for r in df.collect())


def _land(df, folder):
    """Land rows as several files, so that a landing is never whole in one."""
    df.repartition(3).write.mode("append").parquet(folder)


def test_incremental_load_adds_each_row_once(spark, sf0001):
    work = new_work_dir(spark, "stream_law")
    store = Store(spark, f"{work}/db")
    posts = listings(spark, sf0001)
    comments = comment_nodes(spark, sf0001)
    days = sorted(r[0] for r in posts.select("snapshot_date").distinct().collect())
    early = F.col("snapshot_date") <= days[len(days) // 2]
    _land(posts.where(early), f"{work}/posts")
    _land(comments.where(early), f"{work}/comments")

    def run():
        return ingest.incremental_collection_load(store, f"{work}/posts", f"{work}/comments",
                                                  f"{work}/checkpoints")

    run()
    _land(posts.where(~early), f"{work}/posts")
    _land(comments.where(~early), f"{work}/comments")
    full = _counts(run())
    assert _counts(run()) == full
    _land(posts.where(early), f"{work}/posts")
    assert _counts(run()) == full
    assert store.read("posts").count() == posts.distinct().count()
    assert store.read("comments").count() == comments.distinct().count()


def test_late_older_landing_never_replaces_a_newer_one(spark, sf0001):
    work = new_work_dir(spark, "stream_late")
    store = Store(spark, f"{work}/db")
    rows = listings(spark, sf0001)
    feed, day = rows.select("feed", "snapshot_date").first()
    one = rows.where((F.col("feed") == feed) & (F.col("snapshot_date") == day))
    newer = one.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 2 HOURS")) \
               .withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 2 HOURS")) \
               .withColumn("score", F.col("score") + 1)
    _land(newer, f"{work}/listings")
    ingest.streaming_snapshot_ingest(store, f"{work}/listings", f"{work}/checkpoints")
    _land(one, f"{work}/listings")
    table = ingest.streaming_snapshot_ingest(store, f"{work}/listings", f"{work}/checkpoints")
    kept = table.where((F.col("feed") == feed) & (F.col("snapshot_date") == day))
    expected = newer.distinct().select(*kept.columns)
    assert kept.exceptAll(expected).count() == 0 and expected.exceptAll(kept).count() == 0


def test_a_micro_batch_is_read_twice_and_settles_split_landings(spark, sf0001):
    """One landing in two micro-batches, with repeated rows, an older landing and rows without a feed."""
    store = Store(spark, f"{new_work_dir(spark, 'stream_reads')}/db")
    snapshots.create_snapshot_table(store, "posts", schemas.LISTINGS)
    rows = listings(spark, sf0001).distinct()
    feed, day, landed = rows.groupBy("feed", "snapshot_date").agg(F.max("landed_at")).orderBy("feed").first()
    whole = rows.where((F.col("feed") == feed) & (F.col("snapshot_date") == day) & (F.col("landed_at") == landed))
    older = whole.withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 HOUR"))
    first = F.xxhash64("id") % 2 == 0
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    settle = ingest.keep_current_landing(store, "posts")
    for number, part in enumerate((whole.where(first), whole.where(~first))):
        part = part.union(part).union(older).union(part.withColumn("feed", F.lit(None).cast("string")))
        before, size = read.value, part.count()
        settle(part.mapInArrow(counted, part.schema), number)
        assert read.value - before == 2 * size
    kept = store.read("posts")
    expected = whole.select(*kept.columns)
    assert expected.where(first).count() and expected.where(~first).count()
    assert kept.exceptAll(expected).count() == 0 and expected.exceptAll(kept).count() == 0


def test_incremental_load_reads_landed_csv(spark, sf0001):
    work = new_work_dir(spark, "stream_csv")
    store = Store(spark, f"{work}/db")
    posts = listings(spark, sf0001)
    comments = comment_nodes(spark, sf0001)
    for df, folder in ((posts, f"{work}/posts"), (comments, f"{work}/comments")):
        (df.coalesce(1).write.mode("append").option("header", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(folder))
    out = ingest.incremental_collection_load(store, f"{work}/posts", f"{work}/comments",
                                             f"{work}/checkpoints", fmt="csv")
    got = {(r.collection, r.snapshot_date): r.n_rows for r in out.collect()}
    for name, df in (("posts", posts), ("comments", comments)):
        for r in df.distinct().groupBy("snapshot_date").count().collect():
            assert got[(name, r.snapshot_date)] == r["count"]
    ids = store.read("comments").select("comment_id", "body").where(F.col("body").contains("\n"))
    assert ids.count() == comments.distinct().where(F.col("body").contains("\n")).count()
