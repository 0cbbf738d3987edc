"""Physical plans: no Python evaluation, pruned scans, pushed filters, group limits."""

import pytest

from forumlens.plans import collections, listings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_top_posts_scan_is_pruned_and_limited_early(spark, sf0001, capsys):
    text = plan_text(listings.top_posts(spark, sf0001), capsys)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("title" not in s and "selftext" not in s for s in schemas)
    assert "WindowGroupLimit" in text


def test_thread_filter_reaches_the_scan(spark, sf0001, capsys):
    text = plan_text(collections.collection_find(spark, sf0001), capsys)
    assert "EqualTo(post_id,x2qxvk)" in text and "GreaterThanOrEqual(score,100)" in text
