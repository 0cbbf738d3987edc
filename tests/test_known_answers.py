"""Small cases with known answers: tokens, Naive Bayes, F1, time, labels, names."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from forumlens.functions.files import parse_file_name
from forumlens.functions.text import tokens, without_stop_words
from forumlens.operators import classify
from forumlens.operators.labels import binary_labels
from forumlens.session import new_work_dir


def test_tokens_and_stop_words(spark):
    texts = [
        (1, "RT @Some_User: Don't go &amp; see http://t.co/Ab1 #Now"),
        (2, "Café über"),
        (3, "I can't, won't"),
        (4, "!!!"),
        (5, ""),
        (6, None),
    ]
    df = spark.createDataFrame(texts, "id long, t string").select(
        "id", tokens("t").alias("w"), without_stop_words(tokens("t")).alias("f"))
    got = {r.id: (r.w, r.f) for r in df.collect()}
    assert got[1] == (["rt", "some_user", "don", "t", "go", "amp", "see", "http", "t", "co",
                       "ab1", "now"],
                      ["rt", "some_user", "go", "amp", "see", "http", "co", "ab1"])
    assert got[2] == (["caf", "ber"], ["caf", "ber"])
    assert got[3] == (["i", "can", "t", "won", "t"], ["won"])
    assert got[4] == ([], [])
    assert got[5] == ([], [])
    assert got[6] == (None, None)


def _ids_in(lo, hi, n):
    """The first n ids whose split bucket lies in [lo, hi)."""
    out, i = [], 0
    while len(out) < n:
        b = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
        if lo <= b < hi:
            out.append(i)
        i += 1
    return out


def test_naive_bayes_toy_model(spark):
    # Term counts over (xa, xb, xc): [0,1,2] and [0,0,1] are class 0, [2,1,0] is class 1.
    train = _ids_in(0, 64, 3)
    test = _ids_in(80, 100, 3)
    rows = [(train[0], "xb xc xc", "0"), (train[1], "xc", "0"), (train[2], "xa xa xb", "1"),
            (test[0], "xa", "0"), (test[1], "xb xc", "0"), (test[2], "", "0")]
    tweets = spark.createDataFrame(rows, "id long, tweet string, class string")
    trained = classify.train_classifiers(spark, tweets, new_work_dir(spark, "toy"),
                                         targets={"hate_speech": "1"})
    scored = classify.score_labelled(spark, trained, tweets, targets={"hate_speech": "1"},
                                     splits=("test",))
    prob = {r.id: r.probability for r in scored.collect()}
    assert prob[test[0]] == pytest.approx(0.7, abs=1e-9)
    assert prob[test[1]] == pytest.approx(0.184906, abs=1e-6)
    assert prob[test[2]] == pytest.approx(0.4, abs=1e-9)
    weights = {(r.label, r.term): r for r in
               classify.naive_bayes_weights(spark, trained).collect()}
    assert math.exp(weights[(0, "xc")].log_prob) == pytest.approx(4 / 7)
    assert math.exp(weights[(1, "xa")].log_prob) == pytest.approx(3 / 6)
    assert math.exp(weights[(0, "xa")].log_prior) == pytest.approx(3 / 5)


def test_single_class_training_is_an_error(spark):
    ids = _ids_in(0, 64, 3)
    tweets = spark.createDataFrame([(i, "xa xb", "0") for i in ids],
                                   "id long, tweet string, class string")
    with pytest.raises(classify.SingleClassError):
        classify.train_classifiers(spark, tweets, new_work_dir(spark, "one_class"),
                                   targets={"hate_speech": "1"})


@pytest.mark.parametrize("tn,fp,fn,tp,weighted,f1_pos", [
    (7, 1, 1, 1, 0.8, 0.5),
    (9, 0, 1, 0, 0.852632, 0.0),
])
def test_weighted_f1_cases(spark, tn, fp, fn, tp, weighted, f1_pos):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    pred = spark.createDataFrame([("t", a, b) for a, b in rows],
                                 "target string, label int, prediction int")
    w = classify.weighted_f1_by(pred, ["target"]).first()
    assert w.weighted_f1 == pytest.approx(weighted, abs=1e-6)
    per = {r.label: r.f1 for r in classify.f1_by(pred, ["target"]).collect()}
    assert per[1] == pytest.approx(f1_pos)


def test_binary_labels_compare_text_exactly(spark):
    codes = ["0", "1", "2", " 1", "1.0", "2 ", "x", "", None]
    df = binary_labels(spark.createDataFrame([(c,) for c in codes], "class string"))
    got = [(r["class"], r.hate_speech, r.offensive_language) for r in df.collect()]
    assert got == [("0", 0, 0), ("1", 1, 0), ("2", 0, 1), (" 1", 0, 0), ("1.0", 0, 0),
                   ("2 ", 0, 0), ("x", 0, 0), ("", 0, 0), (None, 0, 0)]


def test_file_names_with_underscores(spark):
    names = ["my_Feed_x_posts_2023-11-07.csv", "all_comments_2023-02-14.csv", "notes.csv",
             "all_posts_2023-13-40.csv", "all_thing_2023-11-07.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string").select(
        parse_file_name("n").alias("p"))
    got = [(r.p.feed, r.p.kind, r.p.file_date) for r in df.collect()]
    assert got == [("my_Feed_x", "posts", dt.date(2023, 11, 7)),
                   ("all", "comments", dt.date(2023, 2, 14)),
                   (None, None, None), (None, None, None), (None, None, None)]


def test_split_bucket_matches_md5_rule(spark):
    from forumlens.functions.split import split_bucket
    ids = list(range(50)) + [10**12]
    got = [r.b for r in spark.createDataFrame([(i,) for i in ids], "id long")
           .select(split_bucket("id").alias("b")).collect()]
    assert got == [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]


@pytest.mark.parametrize("size,expected", [
    (1, ["a"]), (3, ["a", "b", "c"]), (5, ["a", "b", "c", "d", "e"]),
    (7, ["a", "b", "c", "d", "e", "f", "g"]), (20, ["a", "b", "c", "d", "e", "f", "g", "h"]),
])
def test_vocabulary_cut_breaks_ties_by_term(spark, size, expected):
    from forumlens.operators.features import vocabulary
    # Counts a:5, b..e:3, f..h:1, so some cuts fall inside a tie group.
    df = spark.createDataFrame([(["a"] * 5 + ["e", "d", "c", "b"] * 3 + ["h", "g", "f"],)],
                               "terms array<string>")
    got = [(r.term, r.idx) for r in vocabulary(df, "terms", size).orderBy("idx").collect()]
    assert got == [(t, i) for i, t in enumerate(expected)]
