"""The stored moderation state, labelling draws, the reply graph and reposts, against direct computations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from forumlens.plans import authors, moderation, reposts
from forumlens.plans.scoring import train_and_save
from forumlens.session import new_work_dir
from forumlens.sources.collections import Store
from forumlens.sources.tables import comment_nodes


@pytest.fixture(scope="module")
def model_path(spark, sf0001):
    return train_and_save(spark, sf0001).model_path


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_no_comments_give_no_report(spark, sf0001, model_path):
    from pyspark.ml import PipelineModel

    store = Store(spark, new_work_dir(spark, "moderated"))
    nothing = comment_nodes(spark, sf0001).limit(0)
    assert moderation.moderate_landings(store, nothing, PipelineModel.load(model_path)).count() == 0


def test_labelling_weights_sum_to_the_eligible_comments(spark, sf0001, model_path):
    drawn = moderation.labelling_sample(spark, sf0001, per_band=5, model_path=model_path).collect()
    bodies = {}
    for r in comment_nodes(spark, sf0001).where("kind = 'comment' and body is not null").collect():
        bodies[r.comment_id] = max(bodies.get(r.comment_id, ((),)), ((r.fetched_at, r.landed_at), r.body))
    eligible = sum(v[1] not in ("[deleted]", "[removed]") and bool(v[1].strip()) for v in bodies.values())
    assert max(Counter((r.target, r.band) for r in drawn).values()) == 5
    for target in {r.target for r in drawn}:
        assert sum(r.weight for r in drawn if r.target == target) == pytest.approx(eligible)


def solved(pairs):
    """Influence from the linear equations, solved directly."""
    names = sorted({name for pair in pairs for name in pair})
    at = {name: i for i, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for (a, b), n in pairs.items():
        passed[at[b], at[a]] = n
    sent = passed.sum(axis=0)
    passed = np.where(sent > 0, passed / np.where(sent > 0, sent, 1), 1 / len(names))
    r = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, r, strict=True))


def test_reply_graph_equals_a_direct_solution(spark, sf0001):
    latest = {}
    for r in comment_nodes(spark, sf0001).where("kind = 'comment'").collect():
        latest[r.comment_id] = max(latest.get(r.comment_id, ((),)), ((r.fetched_at, r.landed_at, r.feed), r.parent_id or ""))
    names = {r.comment_id: r.author for r in spark.read.parquet(f"{sf0001}/comment_authors.parquet").collect()}
    pairs = Counter((names[c], names[p]) for c, (_, p) in latest.items()
                    if p in latest and names.get(c) and names.get(p) and names[c] != names[p])
    found = {r.author: r for r in authors.author_reply_graph(spark, sf0001).collect()}
    expected = solved(pairs)
    assert {a: r.influence for a, r in found.items()} == pytest.approx(expected, rel=1e-7)
    assert sum(r.influence for r in found.values()) == pytest.approx(1)
    partners = defaultdict(set)
    for a, b in pairs:
        partners[a].add(b)
        partners[b].add(a)
    for a, r in found.items():
        assert (r.n_sent, r.n_received) == tuple(sum(n for p, n in pairs.items() if p[i] == a) for i in (0, 1))
        assert r.n_partners == len(partners[a])


def test_influence_in_a_ring_with_a_silent_author(spark):
    """Made-up authors; a ring loses nothing, so its terms shrink as slowly as they can."""
    pairs = {("a", "b"): 3, ("b", "c"): 1, ("c", "a"): 1, ("c", "quiet"): 1}
    table = spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "sender string, receiver string, n long")
    names = spark.createDataFrame([(n,) for n in ("a", "b", "c", "quiet")], "author string")
    found = {r.author: r.influence for r in authors.influence(spark, table, names).collect()}
    assert found == pytest.approx(solved(pairs), rel=1e-8)
    assert authors.influence(spark, table.limit(0), names.limit(0)).count() == 0


def test_reposts_of_one_title_posted_very_often(spark):
    """Made-up posts of two titles by 12 communities over ten weeks, some exactly a week apart."""
    rng, week = random.Random(3), reposts.WEEK
    made = [(i, rng.choice("xy"), f"c{int(rng.random() ** 3 * 12)}", float(rng.randrange(700) * week // 70))
            for i in range(1500)]
    posts = spark.createDataFrame(made, "id int, title string, subreddit string, created double")
    found = reposts.earliest_near(reposts.communities_near(posts, ["title"]), ["title"]).collect()
    assert len(found) == len(made)
    for r in found:
        near = [(t, s) for _, title, s, t in made if title == r.title and abs(t - r.created) <= week]
        assert r.n_communities == len({s for _, s in near}) and r.earliest == min(near)[0]


def test_steps_of_influence_leave_the_replies_where_they_are(spark):
    shares = spark.range(100).selectExpr("id % 10 sender", "id % 7 receiver", "0.01D share").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "sender").persist()
    shares.count()
    known = spark.range(10).selectExpr("id author", "1D received")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = authors._received(shares, authors._received(shares, known))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        shares.unpersist()
    moved = [line for line in plan.splitlines() if "ENSURE_REQUIREMENTS" in line]
    assert moved and not any("hashpartitioning(sender" in line for line in moved)
