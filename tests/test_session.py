"""Session helpers: cluster settings and work folders."""

from corpdesk.session import PARTITION_BYTES, cluster_conf, work_dir


def test_cluster_conf_scales_shuffle_partitions_with_input():
    small = cluster_conf(10 * 1024 ** 3, 100)
    big = cluster_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 300
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (2 * PARTITION_BYTES)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(big["spark.sql.files.maxPartitionBytes"]) == PARTITION_BYTES


def test_work_dirs_are_fresh(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and "/job/" in a
