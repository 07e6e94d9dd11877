"""Test that hot keys are reduced before a shuffle and results do not depend on which are hot."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from loanlens.operators import skew
from loanlens.plans.portfolio import default_rate_cube
from tests import made_up
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_sampling_detects_hot_key_with_one_third_of_rows(spark, hot):
    df = spark.range(6_000_000).selectExpr(
        f"IF(id % 3 = 0, {hot}, 10 + id % 1000) AS key"
    )
    counts = (
        skew.reduce_hot_keys(df, "key", DataFrame.distinct)
        .groupBy("key")
        .count()
        .collect()
    )
    assert Counter(n for _, n in counts) == {1: 1, 4000: 1000}


def test_deduplicates_keys_beyond_hot_key_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 3)
    df = spark.range(1000).selectExpr(
        "nullif(id % 50, 0) AS key", "id % 50 * 2 AS value"
    )
    deduplicated_rows = skew.sort_and_deduplicate(df, "key").collect()
    assert deduplicated_rows == [(key or None, 2 * key) for key in range(50)]


def test_cube_partition_count_scales_with_loan_count(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "PART_ROWS", 2)
    n_partitions = 2 * spark.sparkContext.defaultParallelism
    loans = [made_up.loan(i, user_id=i // 3) for i in range(2 * n_partitions)]
    source = made_up.write_tables(tmp_path, loans=loans)
    cube_df = default_rate_cube(spark, source)
    assert_matches_sql(cube_df, "default_rate_cube", source)
    cube_df.explain()
    assert f", {n_partitions}), REPARTITION_BY_NUM" in capsys.readouterr().out
