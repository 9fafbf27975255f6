from riskframe.session import SHUFFLE_CLEANUP_SETTING, staged
from tests.comparison import wait_until


def test_staging_cleans_up_shuffle_files(spark, new_shuffle_files):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with staged(spark.range(1_000).repartition(3, "id")) as staged_df:
        assert wait_until(lambda: not new_shuffle_files())
        assert sorted(staged_df.toArrow()["id"].to_pylist()) == list(range(1_000))
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
