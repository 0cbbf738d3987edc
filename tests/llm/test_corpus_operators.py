"""The corpus operators on small made-up rows, odd ones included."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from forumlens.llm import (decontaminate, language, mixing, neighbours,
                           passages, personal, quality)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, path string"
WORDS = {"en": "the of and river stone with light under garden morning letter",
         "de": "der und ist straße über mädchen nicht garten morgen brief licht"}


def text(seed, n=60, lang="en"):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "s", "el", str(rng.randrange(50))])
                    for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: nulls, blanks, copies, a repeated row, a long text, clashing columns."""
    near = text(1).split()
    near[5] = "changed"
    rows = [(i, text(i, lang="de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en", f"s{i % 2}")
            for i in range(40)]
    rows += [(50, text(1), "en", None), (51, " ".join(near), None, "s0"), (52, None, "en", "s1"), (53, "", None, None),
             (54, " \n\t ", "en", "s1"), (55, "12 34", "en", "s0"), (56, text(7, 20_000), "en", "s0"),
             (3, text(3, lang="de"), "de", "s1"), (None, text(99), None, "s0"), (57, "no", "en", "s1")]
    return spark.createDataFrame([(*r, 0, "x", "y") for r in rows], SCHEMA).repartition(3).cache()


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_passages(odd_docs):
    kept = by_id(passages.remove_repeated_passages(odd_docs, n=13), "n_words", "n_removed", "kept")
    assert kept[50] == (60, 60, "") and kept[1][1] == 0 and kept[51][1] == 54
    assert kept[52] == (0, 0, "") and kept[54] == (0, 0, "") and kept[3][1] == 0


def test_benchmark_items_are_found_with_edits(odd_docs, spark):
    item = text(500, 30)
    edited = item.replace("e", "E").replace(" ", "  ", 3)[:-4] + "x" + item[-4:]
    docs = spark.createDataFrame([(1, text(1) + " " + edited + " " + text(2)), (2, text(3)), (3, None), (4, "")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "ab")], "item_id long, text string")
    assert [r["doc_id"] for r in decontaminate.keep_uncontaminated(docs, bench).orderBy("doc_id").collect()] == [2, 3, 4]
    assert decontaminate.keep_uncontaminated(odd_docs, bench.limit(0)).count() == odd_docs.count()


def test_mixing_meets_targets_and_limits(odd_docs, spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "ab"[i % 5 == 0]) for i in range(3000)],
                                 "doc_id long, text string, source string")
    rows = mixing.systematic_copies(docs, keep=["doc_id"]).collect()
    for source_size in {r["source_size"] for r in rows}:
        own = [r for r in rows if r["source_size"] == source_size]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    assert max(r["copies"] for r in rows) <= 3
    assert sorted(map(str, rows)) == sorted(map(str, mixing.systematic_copies(docs, keep=["doc_id"]).collect()))
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns


def test_targets_reshare_what_caps_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 890)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 1.0)], "source string, weight double")
    assert {r["source"]: r["target"] for r in mixing.source_targets(sizes, weights).collect()} == pytest.approx(
        {"a": 30.0, "b": 300.0, None: 670.0})


def test_languages(odd_docs):
    model = language.train_language_model(odd_docs)
    from pyspark.sql import functions as F
    found = by_id(odd_docs.where("doc_id is not null").withColumn("f", language.identify_language(F.col("text"), model))
                  .select("doc_id", "f.lang", "f.rejected"), "lang", "rejected")
    assert all(found[i] == ("de" if i % 3 == 0 else "en", False) for i in range(40))
    assert all(found[i] == ("und", True) for i in (52, 53, 54, 55))
    assert language.keep_identified(odd_docs, language.train_language_model(odd_docs.limit(0))).count() == 0


def test_language_training_holds_two_bytes_for_each_part_of_a_word():
    """There are three such parts to a letter; the texts are made up and long enough to outweigh all else."""
    texts = pa.array([text(i, 8000, "en" if i % 2 else "de") for i in range(160)])
    letters = sum(map(len, texts.to_pylist()))
    tracemalloc.start()
    try:
        language.fit_language_model(texts, ["en" if i % 2 else "de" for i in range(160)], epochs=0)
        assert tracemalloc.get_traced_memory()[1] < 9.5 * letters
    finally:
        tracemalloc.stop()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    made = rng.normal(size=(900, 12)).astype(np.float32)
    made[100:200] = made[0]
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(1000, None), (1001, [0.0] * 12), (1002, [None] * 12), (1003, [float("nan")] * 12), (1004, [1.0])]
    table = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert table.count() == 900
    found = neighbours.nearest(table.where("id % 20 = 0"), table, k=10).collect()
    exact = hits = 0
    for q in range(0, 900, 20):
        scores = made.astype(float) @ made[q].astype(float)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        got = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])]
        hits += len(set(best) & set(got))
        exact += 10
    assert hits / exact >= 0.9
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_of_many_queries_equal_those_of_each_alone():
    """Vectors in tight groups, so that queries stop at different leaves; some rows and vectors come twice."""
    rng = np.random.default_rng(2)
    made = np.repeat(rng.normal(size=(40, 16)), 60, axis=0) + rng.normal(size=(2400, 16)) * 0.05
    made[::7] = made[3]
    ids = np.arange(2400) // 2 * 2
    index = neighbours.ProjectedIndex(ids, made, 10)
    wanted = np.arange(0, 2400, 9)
    asked, found, scores = index.search(ids[wanted], made[wanted])
    hits = 0
    for at, row in enumerate(wanted):
        own = asked == at
        _, alone, same = index.search(ids[[row]], made[[row]])
        assert found[own].tolist() == alone.tolist() and np.allclose(scores[own], same)
        assert len(alone) == 10 and ids[row] not in alone
        exact = np.sort((made @ made[row])[ids != ids[row]])[::-1][:10]
        hits += np.isclose(scores[own], exact).sum()
    assert hits / len(asked) >= 0.9


def test_neighbours_with_equal_vectors_come_in_order_of_their_ids():
    for seed in range(60):
        rng = np.random.default_rng(seed)
        made = rng.normal(size=(3000, 64))
        made[rng.integers(0, 3000, 60)] = made[5]
        equal = np.flatnonzero((made == made[5]).all(axis=1))
        asked, found, _ = neighbours.ProjectedIndex(np.arange(3000), made, 20).search(np.arange(0, 3000, 50), made[::50])
        copies = np.isin(found, equal)
        asked, found = asked[copies], found[copies]
        assert ((np.diff(found) > 0) | (np.diff(asked) > 0)).all()


def test_disguised_personal_data():
    """All identifiers here are made up for the test."""
    cases = {"mail jo.doe [at] example [dot] com now": ("email", "jo.doe [at] example [dot] com"),
             "ask jane at example dot org": ("email", "jane at example dot org"),
             "ｊｏｅ＠ｅｘａｍｐｌｅ．ｃｏｍ": ("email", "ｊｏｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
             "call plus one five five five one two three four five six": (
                 "phone", "plus one five five five one two three four five six"),
             "call +1 555-five5five-1234": ("phone", "+1 555-five5five-1234"),
             "𝟒𝟏𝟏𝟏 1111 1111 1111": ("card", "𝟒𝟏𝟏𝟏 1111 1111 1111"),
             "host 192 dot 168 dot 1 dot 7": ("ip", "192 dot 168 dot 1 dot 7")}
    for source, (kind, part) in cases.items():
        plain, spans = personal.find_personal(source)
        assert not plain and [(k, source[a:b]) for k, a, b in spans] == [(kind, part)]
    assert personal.find_personal("look at the dot on one page, at two") == ([], [])
    assert personal.find_personal("10.0.0.256 and 9.9.9.9")[0] == [("ip", 15, 22)]


def test_long_runs_take_linear_time():
    """A megabyte of digits, and of blanks beside a made-up disguise; quadratic time would be hours."""
    assert personal.find_personal("7" * 1_000_000) == ([], [])
    found = personal.find_personal("jo [at]  [dot] x" + " " * 1_000_000 + "jo [at] mail [dot] example")[1]
    assert [kind for kind, _, _ in found] == ["email"]


def test_personal_data_report(spark, tmp_path):
    """All identifiers here are made up for the test."""
    rows = [(1, "a@b.example, 10.1.2.3 and c@d.example"), (2, None), (3, "ü jo at mail dot org")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(personal.document_personal_data(spark, str(tmp_path)), "n_email", "n_ip", "base_sha256", "spans")
    listed = "email:0:11,ip:13:21,email:26:37"
    assert found[1] == (2, 1, hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert found[2] == (0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert found[3][0] == 0 and found[3][3] == "email:2:20"


def test_quality_shrinks_sparse_sites(odd_docs, spark):
    sums = spark.createDataFrame([("big", 1000, 500.0), ("tiny", 1, 1.0), ("mid", 100, 5.0)],
                                 "host string, n long, bad double")
    from pyspark.sql import functions as F
    share = {r["host"]: r["share"] for r in quality.shrunk_shares(sums, ["host"], F.lit(0.4)).collect()}
    assert abs(share["big"] - 0.5) < 0.01 < abs(share["tiny"] - 1.0)
    texts = pa.array([text(i) + (" rotten" if i % 4 == 0 else "") for i in range(200)])
    weights = quality.fit_logistic(texts, np.array([i % 4 == 0 for i in range(200)], float))
    docs = odd_docs.selectExpr("doc_id", "text", "source as host", "lang as path")
    assert quality.site_quality(docs, weights).where("keep is not null").count() == odd_docs.count()


def test_own_evidence_counts_once(spark):
    """A document alone on its host is judged as its text alone suggests."""
    texts = [text(i) + (" rotten" if i % 4 == 0 else "") for i in range(200)]
    weights = quality.fit_logistic(pa.array(texts), np.array([i % 4 == 0 for i in range(200)], float))
    docs = spark.createDataFrame([(i, t, "lone" if i == 0 else f"h{i % 3}", "p") for i, t in enumerate(texts)],
                                 "doc_id long, text string, host string, path string")
    found = by_id(quality.site_quality(docs, weights), "text_bad", "bad")
    assert found[0][1] == pytest.approx(found[0][0], abs=1e-3)
    assert quality.site_quality(docs.limit(0), weights).count() == 0
