"""Session settings and the shared folder."""

from stocksync.session import RECOMMENDED_CONF, build_session, new_run_dir, shared_dir


def test_build_session_applies_runtime_settings(spark):
    session = build_session(shuffle_partitions=8)
    assert session is spark
    for key in ("spark.sql.adaptive.enabled", "spark.sql.session.timeZone",
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"):
        assert session.conf.get(key) == RECOMMENDED_CONF[key]


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(configured.rstrip("/") + "/x/run-")
