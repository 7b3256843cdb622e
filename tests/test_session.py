from shelfwise.session import recommended_settings


def test_settings_scale_with_input():
    small = recommended_settings(10 * 2**30, 8)
    large = recommended_settings(100 * 2**40, 8000, executor_memory_bytes=32 * 2**30)
    assert int(small["spark.sql.shuffle.partitions"]) == 52
    assert int(large["spark.sql.shuffle.partitions"]) == 524288
    assert int(large["spark.sql.files.maxPartitionBytes"]) == 512 * 2**20
    assert int(recommended_settings(100 * 2**40, 8000, executor_memory_bytes=4 * 2**30)["spark.sql.files.maxPartitionBytes"]) == 256 * 2**20
    assert all(v for v in large.values())
