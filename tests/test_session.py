"""Where scratch output goes."""

from __future__ import annotations

from tarmac.session import scratch_path, shared_dir


def test_scratch_paths_are_fresh_and_below_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(base + "/x-") and b.startswith(base + "/x-")
    assert base in (spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir().rstrip("/"))
