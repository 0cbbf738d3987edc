"""Spelling variants against a comparison of all pairs of words."""

import itertools
import random

import pytest

from forumlens.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("together", [1, 4096])
def test_variants_of_made_up_words(spark, monkeypatch, together):
    monkeypatch.setattr(spelling, "TOGETHER", together)
    rng, counts = random.Random(12), {}
    for letters in ("ab", "abcdeé", "aß"):
        for _ in range(250):
            counts["".join(rng.choice(letters) for _ in range(rng.randrange(5, 10)))] = rng.randrange(3, 60)
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [(" ".join(words[i:i + 500]).replace("a", "A", 3), i) for i in range(0, len(words), 500)]
    docs = spark.createDataFrame([*texts, (None, 1), ("", 2), ("four rare words1 rarer", 3)], "text string, n int")
    assert {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()} == expected(counts)


def test_no_words_and_very_long_words(spark):
    docs = spark.createDataFrame([("x" * 100_000 + " " + "x" * 99_999 + "y",)] * 3, "text string")
    found = {r.word[-1]: r for r in spelling.spelling_variants(docs).collect()}
    assert found["x"].n_near == found["y"].n_near == 1 and found["x"].form is None
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_forms_are_followed_to_the_end(spark):
    chain = [("a" * (i + 5), "a" * (i + 6) if i < 20 else None) for i in range(21)]
    roots = spelling.follow_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {r.root for r in roots} == {"a" * 25} and len(roots) == 21
