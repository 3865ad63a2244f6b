"""Scale settings: partitions grow with the input, never below the task slots."""

from strata.session import MB, scale_settings


def test_partitions_follow_input_size():
    small = scale_settings(10 * MB, cores=8)
    big = scale_settings(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * MB)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
