"""Session helpers: partition sizing and the shared work folder."""

from __future__ import annotations

from sparkledger.session import checkpoint_dir, fresh_work_dir, scale_conf


def test_scale_conf_grows_with_input():
    small = scale_conf(10 * 1024**2, cores=8)
    big = scale_conf(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    a, b = fresh_work_dir(spark, "x"), fresh_work_dir(spark, "x")
    assert a.startswith(root + "/") and b.startswith(root + "/") and a != b
