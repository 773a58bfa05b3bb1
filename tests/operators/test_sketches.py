import pytest
from pyspark.sql.functions import col

from tests.support.compare import count_values, collect_rows
from weirflow.operators.sketches import BloomFilter, estimate_column_cardinality


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_reloaded_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path, max_broadcast_rows
):
    key = col("id").cast("string").alias("key")
    BloomFilter.write(spark.range(20_000).select(key), ["key"], str(tmp_path))
    probes_df = spark.range(40_000).select(key, (col("id") < 20_000).alias("is_known"))
    result_df = BloomFilter(spark, str(tmp_path)).screen(
        probes_df, "verdict", max_broadcast_rows
    )
    outcomes = count_values(result_df, "is_known", "verdict")
    assert outcomes[True, True] == 20_000
    assert outcomes[False, False] > 19_900
    assert outcomes.total() == 40_000


def test_estimates_cardinality_above_exact_count_threshold(spark):
    columns = ["string(id) AS `a.b`", "'' AS blank", "string(NULL) AS no"]
    df = spark.range(100_000).selectExpr(*columns)
    stats = {
        row["column_name"]: row
        for row in collect_rows(estimate_column_cardinality(df, df.columns))
    }
    assert stats["a.b"]["distinct_estimate"] == pytest.approx(100_000, rel=0.03)
    assert (stats["blank"]["distinct_estimate"], stats["blank"]["max_length"]) == (1, 0)
    assert (stats["no"]["distinct_estimate"], stats["no"]["max_length"]) == (0, None)
