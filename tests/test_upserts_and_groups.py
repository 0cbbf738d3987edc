"""State tables merged batch by batch, comment groups, and reports that read no comment text."""

import inspect
import itertools
import re
from collections import Counter

import pytest

from forumlens.operators.sketches import minhash_buckets
from forumlens.plans import comments, landing, sketches
from forumlens.sources.tables import comment_nodes


def test_comment_groups_against_all_pairs(spark, sf0001):
    rows = sketches.near_duplicate_groups(spark, sf0001).collect()
    group = {r.comment_id: r.group_id for r in rows}
    assert len(group) == len(rows)
    latest = {}
    for r in comment_nodes(spark, sf0001).where("kind = 'comment'").collect():
        if r.comment_id not in latest or (r.fetched_at, r.landed_at) > latest[r.comment_id][0]:
            latest[r.comment_id] = ((r.fetched_at, r.landed_at), r.body)
    sets = {c: frozenset(re.findall(r"[a-z0-9_]+", body.lower())) for c, (_, body) in latest.items()
            if body not in (None, "[deleted]", "[removed]")}
    sets = {c: words for c, words in sets.items() if len(words) >= 5}
    assert set(group) == set(sets)
    linked = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
              if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert sum(group[a] == group[b] for a, b in linked) >= 0.9 * len(linked) > 0
    assert all(group[a] == group[b] for a, b in linked if sets[a] == sets[b])
    reached = {c: c for c in sets}
    for _ in range(20):
        for a, b in linked:
            if group[a] == group[b]:
                reached[a] = reached[b] = min(reached[a], reached[b])
    assert reached == group  # a group holds nothing but what its own links connect
    sizes = Counter(group.values())
    assert all(r.group_size == sizes[r.group_id] for r in rows)


def test_small_groups_written_from_one_template(spark, sf0001, tmp_path):
    """Made-up comments: 400 pairs that share 16 words with all others and one more with each other."""
    shared = " ".join(f"common{i}" for i in range(16))
    made = [(f"{i:03}{side}", f"{shared} topic{i} {side}{i} {side}{side}{i}") for i in range(400) for side in "ab"]
    one = comment_nodes(spark, sf0001).where("kind = 'comment'").limit(1)
    one.drop("comment_id", "body").crossJoin(spark.createDataFrame(made, "comment_id string, body string")).select(
        one.columns).write.parquet(f"{tmp_path}/comment_nodes.parquet")
    group = {r.comment_id: r.group_id for r in sketches.near_duplicate_groups(spark, str(tmp_path)).collect()}
    assert len(group) == 800 and all(c[:3] == g[:3] for c, g in group.items())
    assert sum(group[f"{i:03}a"] == group[f"{i:03}b"] for i in range(400)) >= 0.9 * 400


@pytest.mark.parametrize("report", [comments.orphan_comments, comments.comment_count_reconciliation,
                                    landing.landing_duplicates])
def test_counting_reports_read_no_comment_text(spark, sf0001, report):
    plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "body" not in plan


def test_unlike_sets_seldom_share_a_bucket(spark):
    """Made-up word sets: 3,000 that share 10 of their 20 words, and 300 copies with two words added or left out."""
    defaults = inspect.signature(sketches.near_duplicate_comments).parameters
    sets = [(i, [f"common{j}" for j in range(10)] + [f"own{i}-{j}" for j in range(10)]) for i in range(3000)]
    sets += [(3000 + i, words[2:] if i % 2 else words + ["one", "more"]) for i, words in sets[:300]]
    keyed = minhash_buckets(spark.createDataFrame(sets, "id long, words array<string>"), "id", "words",
                            defaults["bands"].default, defaults["rows"].default)
    pairs = {(r.id, r.other) for r in keyed.join(keyed.toDF("other", "n", "bucket"), "bucket").where(
        "id < other").select("id", "other").distinct().collect()}
    near = {(i, 3000 + i) for i in range(300)}
    assert len(near & pairs) >= 0.98 * len(near)
    # Similarity 1/3 for 5.4 million pairs: five values a bucket would compare over 200,000 of them.
    assert len(pairs - near) < 10_000
