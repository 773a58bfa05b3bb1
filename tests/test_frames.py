import pytest

from weirflow.frames import (
    MAX_METADATA_ROWS,
    cached,
    collect_metadata,
    repartition_if_few_splits,
)


def test_repartitions_only_inputs_with_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert repartition_if_few_splits(partitioned_df, "id") is partitioned_df
    result_df = repartition_if_few_splits(spark.range(100, numPartitions=1), "id")
    assert (result_df.rdd.getNumPartitions() > 1) == (cores > 2)


def test_collect_metadata_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="numbers"):
        collect_metadata(spark.range(MAX_METADATA_ROWS + 1), "numbers")


def test_cached_unpersists_on_exception(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk
