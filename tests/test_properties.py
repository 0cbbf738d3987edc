"""Laws the jobs must keep: layout independence, idempotent merges and loads,
partition-scoped rewrites, round trips, and agreement with brute force."""

import datetime as dt
import itertools
import json
import re
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import sketches as SK
from forumlens.operators.threads import resolve_ancestry
from forumlens.plans import sketches
from forumlens.session import new_work_dir
from forumlens.sources import csv_files, snapshots
from forumlens.sources.collections import Store, export_json_lines, rows_to_documents
from forumlens.sources.tables import annotated_tweets, comment_nodes, listings
from forumlens.plans.collections import load_once


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_split_does_not_depend_on_layout(spark, sf001):
    from forumlens.operators.labels import with_split
    tweets = annotated_tweets(spark, sf001)
    a = with_split(tweets).select("id", "split")
    b = with_split(tweets.repartition(7, "tweet").orderBy(F.rand(3))).select("id", "split")
    assert _rows(a) == _rows(b)


def test_replacing_a_feed_day_leaves_the_others(spark, sf0001):
    rows = listings(spark, sf0001)
    store = Store(spark, new_work_dir(spark, "snap_test"))
    snapshots.create_snapshot_table(store, "posts", schemas.LISTINGS)
    snapshots.write_feed_days(store, "posts", rows)
    feed, day = rows.select("feed", "snapshot_date").orderBy("snapshot_date", "feed").first()
    this = (F.col("feed") == feed) & (F.col("snapshot_date") == day)
    before = _rows(store.read("posts").where(~this).select(*rows.columns))
    snapshots.replace_feed_day(store, "posts", rows.limit(0), feed, day)
    after = store.read("posts")
    assert after.where(this).count() == 0
    assert _rows(after.where(~this).select(*rows.columns)) == before
    snapshots.replace_feed_day(store, "posts", rows.where(this), feed, day)
    assert _rows(store.read("posts").where(this).select(*rows.columns)) == _rows(rows.where(this))


def test_collections_append_drop_load_once(spark, sf0001):
    rows = listings(spark, sf0001)
    store = Store(spark, new_work_dir(spark, "coll_test"))
    store.drop("posts")
    store.append("posts", rows)
    store.append("posts", rows)
    assert store.read("posts").count() == 2 * rows.count()
    store.drop("posts")
    assert not store.exists("posts")
    tweets = annotated_tweets(spark, sf0001)
    load_once(store, "texts", tweets, "id")
    load_once(store, "texts", tweets, "id")
    assert _rows(store.read("texts")) == _rows(tweets)
    updated = store.update("texts", "texts_flagged", F.col("class") == "1",
                           {"flag": F.lit(True)})
    assert updated.where(F.col("flag")).count() == tweets.where(F.col("class") == "1").count()
    assert updated.where(F.col("flag").isNull()).count() == tweets.where(
        ~F.coalesce(F.col("class") == "1", F.lit(False))).count()
    assert _rows(store.read("texts")) == _rows(tweets)


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up values for the test: line breaks, quotes, spaces, backslashes, Unicode.
    values = ["one\ntwo", 'say "hi", ok', "  padded  ", "ends with \\", "emoji 😀 and 中文",
              "a,b;c", None]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "k string, v string")
    path = f"{new_work_dir(spark, 'csv_test')}/out"
    csv_files.write_csv(df, path)
    back = csv_files.read_csv_strings(spark, path)
    assert _rows(back) == _rows(df)


def test_publishing_replaces_what_other_processes_left(spark):
    path = f"{new_work_dir(spark, 'csv_test')}/out"
    theirs = spark.createDataFrame([("theirs",)], "v string")
    theirs.write.option("header", True).csv(f"{path}/theirs")
    with pytest.raises(FileNotFoundError):
        csv_files.read_published(spark, path)
    for i in range(3):
        df = spark.createDataFrame([(f"version {i}",)] * (3 - i), "v string")
        csv_files.publish_csv(df, path)
        assert _rows(csv_files.read_published(spark, path)) == _rows(df)
    program = ("import sys; from forumlens.session import build_session; from forumlens.sources import csv_files; "
               "spark = build_session('local[1]', 1); "
               "csv_files.publish_csv(spark.createDataFrame([('second process',)], 'v string'), sys.argv[1]); spark.stop()")
    subprocess.run([sys.executable, "-c", program, path], check=True, timeout=180, capture_output=True)
    assert [r.v for r in csv_files.read_published(spark, path).collect()] == ["second process"]
    assert _rows(csv_files.read_csv_strings(spark, f"{path}/theirs")) == _rows(theirs)


def test_a_feed_day_is_one_file(spark, sf001):
    rows = listings(spark, sf001).select("id", "feed", "snapshot_date").repartition(16).cache()
    store = Store(spark, new_work_dir(spark, "one_file"))
    snapshots.create_snapshot_table(store, "posts", rows.schema)
    snapshots.write_feed_days(store, "posts", rows)
    store.append("appended", rows, partition_by=["snapshot_date"])
    for table, key in (("posts", ["feed", "snapshot_date"]), ("appended", ["snapshot_date"])):
        files = store.read(table).select(*key, F.input_file_name().alias("file")).distinct()
        assert files.count() == rows.select(*key).distinct().count()


def test_csv_refuses_a_folder_it_did_not_write(spark):
    path = f"{new_work_dir(spark, 'csv_test')}/theirs"
    theirs = spark.createDataFrame([("kept",)], "v string")
    theirs.write.option("header", True).csv(path)
    for _ in range(2):
        with pytest.raises(AnalysisException):
            csv_files.write_csv(spark.createDataFrame([("lost",)], "v string"), path)
    assert _rows(csv_files.read_csv_strings(spark, path)) == _rows(theirs)


def test_json_export_and_documents_round_trip(spark, odd):
    rows = comment_nodes(spark, odd).select("comment_id", "body", "score", "created",
                                            "snapshot_date")
    path = f"{new_work_dir(spark, 'json_test')}/out"
    export_json_lines(rows, path, "snapshot_date")
    back = spark.read.schema("comment_id string, body string, score bigint, created double, "
                             "snapshot_date date").json(path)
    assert _rows(back.select(*rows.columns)) == _rows(rows)
    tweets = annotated_tweets(spark, odd)
    docs = {r.id: json.loads(r.doc) for r in rows_to_documents(tweets, "id").collect()}
    for r in tweets.collect():
        assert docs[r.id] == {"id": r.id, "tweet": r.tweet, "class": r["class"]}


def test_ancestry_matches_brute_force(spark):
    # A made-up forest: a deep chain, a reply to an unknown parent, and a loop.
    edges = {"a": None, "b": "a", "c": "b", "d": "c", "e": "a", "f": "zz", "g": "f",
             "h": "i", "i": "h", "j": None, "k": "j",
             "l": "m", "m": "n", "n": "l", "o": "l", "p": "o", "q": "p", "r": "q"}
    nodes = spark.createDataFrame([(k, "p", v) for k, v in edges.items()],
                                  "comment_id string, post_id string, parent_id string")
    got = {r.comment_id: (r.depth, r.root_id, sorted(r.ancestors))
           for r in resolve_ancestry(spark, nodes, new_work_dir(spark, "tree_test")).collect()}

    def walk(n):
        seen, path, cur = set(), [], edges[n]
        while cur is not None:
            if cur not in edges or cur in seen:
                return None, None, sorted(p for p in path if p in edges)
            seen.add(cur)
            path.append(cur)
            cur = edges[cur]
        return len(path) + 1, (path[-1] if path else n), sorted(path)

    for n in edges:
        depth, root, path = walk(n)
        assert got[n][0] == depth, n
        assert got[n][1] == root, n
        assert got[n][2] == [p for p in path if p != n], n


def _words(text):
    return set(re.findall(r"[a-z0-9_]+", text.lower()))


def test_near_duplicates_against_all_pairs(spark, sf0001):
    out = {(r.comment_a, r.comment_b): r.jaccard
           for r in sketches.near_duplicate_comments(spark, sf0001).collect()}
    nodes = comment_nodes(spark, sf0001).where(F.col("kind") == "comment")
    latest = {}
    for r in nodes.collect():
        key = (r.fetched_at, r.landed_at)
        if r.comment_id not in latest or key > latest[r.comment_id][0]:
            latest[r.comment_id] = (key, r.body)
    sets = {c: _words(b) for c, (_, b) in latest.items()
            if b is not None and b not in ("[deleted]", "[removed]")}
    sets = {c: s for c, s in sets.items() if len(s) >= 5}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            truth[(a, b)] = j
    assert all(j >= 0.8 for j in out.values())
    assert all(abs(out[k] - truth[k]) < 1e-12 for k in out if k in truth)
    assert set(out) <= set(truth)
    assert {k for k, j in truth.items() if j == 1.0} <= set(out)
    assert len(set(out) & set(truth)) >= 0.9 * len(truth)


def test_sketches_stay_within_stated_error(spark, sf001):
    rows = comment_nodes(spark, sf001).where(
        (F.col("kind") == "comment") & F.col("body").isNotNull()).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.snapshot_date, set()).update(re.findall(r"[a-z0-9_]+", r.body.lower()))
    for r in sketches.approx_distinct_terms(spark, sf001).collect():
        exact = len(by_day[r.snapshot_date])
        assert abs(r.n_terms_estimate - exact) <= 0.05 * exact

    from forumlens.functions.text import english_stop_words
    stop = set(english_stop_words())
    counts = Counter(t for r in rows for t in re.findall(r"[a-z0-9_]+", r.body.lower())
                     if t not in stop)
    total = sum(counts.values())
    got = {r.term: r.est_count for r in sketches.approx_top_terms(spark, sf001).collect()}
    for term, n in counts.items():
        if n >= 0.0025 * total:
            assert term in got
        if n < 0.0015 * total:
            assert term not in got
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.0005 * total


def test_misra_gries_bound_on_a_hot_key(spark):
    # One word holds a third of all rows; the rest are spread thin.
    words = ["hot"] * 3000 + [f"w{i % 2500}" for i in range(6000)]
    df = spark.createDataFrame([(w,) for w in words], "term string").repartition(4)
    summary = SK.misra_gries(df, "term", 100).collect()
    total = sum(r["count"] for r in summary if r.term is None)
    est = Counter()
    for r in summary:
        if r.term is not None:
            est[r.term] += r["count"]
    assert total == len(words)
    assert 3000 - total / 101 <= est["hot"] <= 3000


def test_length_quantiles_within_rank_error(spark, sf001):
    rows = comment_nodes(spark, sf001).where(F.col("kind") == "comment").collect()
    latest = {}
    for r in rows:
        key = (r.fetched_at, r.landed_at)
        if r.comment_id not in latest or key > latest[r.comment_id][0]:
            latest[r.comment_id] = (key, r.feed, r.body)
    lengths = {}
    for _, feed, body in latest.values():
        if body is not None:
            lengths.setdefault(feed, []).append(len(body))
    for r in sketches.approx_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r.feed])
        n = len(values)
        assert r.n_comments == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_random_split_evaluation_reports_both_targets(spark, sf001):
    from forumlens.plans.classification import reference_random_split_f1
    rows = {r.target: r for r in reference_random_split_f1(spark, sf001).collect()}
    assert set(rows) == {"hate_speech", "offensive_language"}
    n_texts = annotated_tweets(spark, sf001).where(F.col("tweet").isNotNull()).count()
    for r in rows.values():
        assert 0.0 <= r.weighted_f1 <= 1.0
        assert r.n_train + r.n_test < n_texts
        assert 0.55 * n_texts < r.n_train < 0.75 * n_texts


def test_document_scan_keeps_a_key_that_is_always_null(spark):
    from forumlens.sources.collections import scan_documents
    path = f"{new_work_dir(spark, 'docs_null')}/docs"
    # Made-up documents for the test; the key "moderated" is null in every one.
    docs = ['{"id": "a1", "title": "x", "moderated": null}',
            '{"id": "b2", "title": null, "moderated": null}']
    spark.createDataFrame([(d,) for d in docs], "value string").write.text(path)
    out = scan_documents(spark, path)
    assert set(out.columns) == {"id", "title", "moderated"}
    assert dict(out.dtypes)["moderated"] == "string"
    assert sorted((r.id, r.title) for r in out.collect()) == [("a1", "x"), ("b2", None)]


@pytest.mark.parametrize("job", ["snapshot_scan", "daily_snapshot_ingest"])
def test_missing_feed_day_is_an_error(spark, sf0001, job):
    from forumlens.plans import collections as jobs
    with pytest.raises(jobs.MissingFeedDay):
        getattr(jobs, job)(spark, sf0001, feed="no_such_feed", day=dt.date(2023, 1, 1))
    rows = listings(spark, sf0001)
    feed, day = rows.select("feed", "snapshot_date").first()
    with pytest.raises(jobs.MissingFeedDay):
        getattr(jobs, job)(spark, sf0001, feed=feed, day=day - dt.timedelta(days=400))


def test_append_widens_a_collection_for_new_keys(spark):
    store = Store(spark, new_work_dir(spark, "widen"))
    store.append("docs", spark.createDataFrame([("a", 1)], "id string, n int"))
    store.append("docs", spark.createDataFrame([("b", "x")], "id string, tag string"))
    rows = sorted(tuple(r) for r in store.read("docs").select("id", "n", "tag").collect())
    assert rows == [("a", 1, None), ("b", None, "x")]


def test_landed_text_is_read_to_declared_types(spark):
    from forumlens.plans.collections import _typed
    # Made-up landed values for the test, one of them unreadable as a number.
    df = spark.createDataFrame([("p1", "12", "2023-11-07"), ("p2", "x", "2023-11-08")],
                               "id string, score string, snapshot_date string")
    out = _typed(df, schemas.LISTINGS)
    assert dict(out.dtypes)["score"] == "bigint" and dict(out.dtypes)["snapshot_date"] == "date"
    got = sorted((r.id, r.score, r.snapshot_date, r.title) for r in out.collect())
    assert got == [("p1", 12, dt.date(2023, 11, 7), None), ("p2", None, dt.date(2023, 11, 8), None)]
