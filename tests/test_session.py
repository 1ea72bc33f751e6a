"""Session helpers: the shared work folder and partition sizing."""

from ledgerflow.session import new_run_dir, sized_conf, work_root


def test_work_root_is_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root + "/job/")


def test_sized_conf_scales_with_input():
    small = sized_conf(10**9)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = sized_conf(100 * 10**12)
    assert big["spark.sql.shuffle.partitions"] == "372530"
    mid = sized_conf(5 * 10**12)
    assert int(mid["spark.sql.shuffle.partitions"]) == -(-5 * 10**12 // (256 * 1024 * 1024))
    assert mid["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)
