"""The command line lists every job and runs one."""

import subprocess
import sys

from forumlens.__main__ import jobs, main


def test_lists_jobs_with_a_summary(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in out}
    assert {"top_posts", "classifier_holdout_f1", "rows_to_documents", "reply_counts"} <= names
    assert all(len(line.split()) > 1 for line in out)
    assert "train_and_save" not in jobs()


def test_runs_a_job_into_a_new_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "top_posts")
    assert main(["run", "top_posts", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_load_resumes_in_a_new_session(spark, sf0001, tmp_path):
    """Two processes, each with a catalog of its own, load one landing after the other."""
    for name, part in (("a", "snapshot_date < '2023-07-01'"), ("b", "snapshot_date >= '2023-07-01'")):
        for table, folder in (("listings", "posts"), ("comment_nodes", "comments")):
            spark.read.parquet(f"{sf0001}/{table}.parquet").where(part).write.mode("append").parquet(
                f"{tmp_path}/{folder}")
        subprocess.run([sys.executable, "-m", "forumlens", "load", f"{tmp_path}/posts", f"{tmp_path}/comments",
                        f"{tmp_path}/store", "--master", "local[2]", "--work-dir", f"{tmp_path}/work"],
                       check=True, timeout=300)
    for table, folder in (("listings", "posts"), ("comment_nodes", "comments")):
        assert (spark.read.parquet(f"{tmp_path}/store/tables/{folder}").count()
                == spark.read.parquet(f"{sf0001}/{table}.parquet").distinct().count())
