"""Command line: list the jobs, or run one and write or show its result.

    python -m forumlens list
    python -m forumlens run top_posts /data/landed --out /data/reports/top_posts
    python -m forumlens run classifier_holdout_f1 /data/landed --show 20
    python -m forumlens load /landing/posts /landing/comments /data/collections

``run`` builds a session (or joins the active one from ``spark-submit``);
stored tables go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from forumlens.plans import (authors, classification, collections, comments, landing, listings, moderation,
                             reposts, scoring, selection, sketches, state, threads)

MODULES = (authors, classification, collections, comments, landing, listings, moderation, reposts, scoring,
           selection, sketches, state, threads)


def jobs() -> dict[str, object]:
    """Every public job function of the plan modules: (spark, data_dir) -> DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame",):
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forumlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    load = sub.add_parser("load", help="add newly landed files to the collections, once each")
    load.add_argument("posts", help="folder where post files land")
    load.add_argument("comments", help="folder where comment files land")
    load.add_argument("store", help="folder of the collections and the load's progress; reused by the next load")
    load.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding listings, comment_nodes, annotated_tweets")
    run.add_argument("--out", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    for command in (run, load):
        command.add_argument("--master", help="Spark master; default: what spark-submit set, else local")
        command.add_argument("--work-dir", help="shared folder for stored tables (spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.command == "run" and args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m forumlens list'")

    from pyspark.sql import SparkSession

    from forumlens.session import build_session

    spark = SparkSession.getActiveSession() or build_session(args.master, work_dir=args.work_dir)
    if args.command == "load":
        from forumlens.sources.collections import Store
        from forumlens.streaming.ingest import incremental_collection_load

        store = Store(spark, f"{args.store}/tables", "forumlens_collections")
        store.attach("posts")
        store.attach("comments")
        incremental_collection_load(store, args.posts, args.comments, f"{args.store}/progress", args.format).show(400)
        return 0
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
