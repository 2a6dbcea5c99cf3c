"""Session helpers: local core count, shared folder, scoped settings."""

from tripkit.session import _local_cores, run_dir, session_conf, shared_dir


def test_local_cores():
    assert _local_cores("local[3]") == 3
    assert _local_cores("local[4,2]") == 4
    assert _local_cores("local") == 1
    assert _local_cores("local[*]") >= 1
    assert _local_cores("spark://host:7077") is None


def test_shared_dir_reads_the_session_setting(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(f"{folder}/tripkit/job/")


def test_session_conf_restores(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with session_conf(spark, {key: "3", "spark.sql.test.unset.key": "x"}):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
    assert spark.conf.get("spark.sql.test.unset.key", None) is None
