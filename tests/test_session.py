from tidemark.session import RECOMMENDED_CONF, apply_recommended, checkpoint_root, run_folder


def test_apply_recommended_and_run_folders(spark):
    saved = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    try:
        apply_recommended(spark)
        assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_CONF.items())
    finally:
        for k, v in saved.items():
            if v is not None:
                spark.conf.set(k, v)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark))
