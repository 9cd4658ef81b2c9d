"""Tests that the skew-handling operators distribute hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from doiweave.operators import ordered_groups
from doiweave.operators.joins import (
    HotKeys,
    many_to_many_join,
    lookup_join,
    add_key_aggregates,
)
from doiweave.queries import quality
from doiweave.session import overriding
from tests.support.data import add_rows, to_multiset, rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_skewed_df(spark, n_rows: int = 20_000):
    return spark.range(n_rows).selectExpr(
        "IF(id % 2 = 0, 0, NULLIF(id % 1000, 1)) AS key", "id"
    )


def largest_partition_share(df) -> float:
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_only_high_frequency_keys_are_hot(spark):
    hash_of_zero = spark.sql("SELECT xxhash64(0L)").first()[0]
    assert HotKeys.of(create_skewed_df(spark), ["key"]).pieces.keys() == {hash_of_zero}
    assert not HotKeys.of(create_skewed_df(spark), ["id"]).pieces


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    fact_df = create_skewed_df(spark)
    lookup_df = spark.range(0, 1000, 3).selectExpr("id AS key", "-id AS value")
    assert to_multiset(lookup_join(fact_df, lookup_df, "key", how)) == to_multiset(
        fact_df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    fact_df = spark.range(0, 20_000, 1, 32).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(20_000).toDF("key")
    with overriding(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_partition_share(fact_df.join(lookup_df, "key")) > 0.5
        assert largest_partition_share(lookup_join(fact_df, lookup_df, "key")) < 0.2


def test_many_to_many_join_handles_skew_on_either_side(spark):
    left = create_skewed_df(spark).filter("key != 5 OR id = 5")
    right = spark.range(6000).selectExpr(
        "IF(id < 2000, id DIV 2, 5) AS key", "id AS other"
    )
    joined = many_to_many_join(left, right, "key")
    assert to_multiset(joined) == to_multiset(left.join(right, "key"))
    assert largest_partition_share(joined.filter("key = 5")) < 0.7


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    numbered = ordered_groups.add_global_row_number(
        spark.range(1000), [desc("id")], "rank", first=0
    )
    assert to_multiset(numbered) == to_multiset((n, 999 - n) for n in range(1000))


@pytest.mark.parametrize("keys", [["key"], ["key", "side"]])
def test_group_windows_match_native_window_functions(spark, keys):
    df = (
        create_skewed_df(spark, 3000)
        .na.drop()
        .selectExpr("*", "id % 3 AS side", "hash(id) AS value")
    )
    ordered_window = Window.partitionBy(*keys).orderBy("id")
    group_window = Window.partitionBy(*keys)
    expected = df.select(
        "*",
        row_number().over(ordered_window),
        count_if(col("value") > 0).over(group_window),
        lag("value").over(ordered_window),
        lead("value").over(ordered_window),
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": "13"}):
        result = ordered_groups.apply_group_windows(
            df,
            keys,
            ["id"],
            position=ordered_groups.group_row_number(),
            n_positive=ordered_groups.group_count("value > 0"),
            previous=ordered_groups.previous_value("value"),
            following=ordered_groups.next_value("value"),
        )
        assert to_multiset(result) == to_multiset(expected)


def test_doi_recovery_deduplicates_matches_across_titles(spark, tmp_path):
    titles = {"r1": "AB", "r2": "A", "r3": "BC", "r4": "A", "other": "D"}
    titles |= {"u1": "ABC", "u2": "ABC", "u3": "B", "u4": "AD"}
    data_dir = add_rows(
        tmp_path,
        id_doi_rows=[(1, "r", "10.1/x"), (2, "o", "10.1/y")],
        br_id_rows=[(n, br_id, br_id[0]) for n, br_id in enumerate(titles)],
        br_citation_rows=[
            (br_id, title, None) for br_id in titles for title in titles[br_id]
        ],
    )
    candidates = quality.recover_dois_by_title(spark, data_dir)
    assert sorted(rows(candidates)) == [
        ("u1", "10.1/x", 4),
        ("u2", "10.1/x", 4),
        ("u3", "10.1/x", 2),
    ]


def test_key_aggregates_are_correct_when_hot_key_spans_partitions(spark):
    df = spark.range(12_000).selectExpr("IF(id < 4000, -1, id DIV 2) AS key", "id")
    totals = add_key_aggregates(df, "key", n=count("*"), first=F.min("id"))
    expected = [
        (-1, n, 4000, 0) if n < 4000 else (n // 2, n, 2, n - n % 2)
        for n in range(12_000)
    ]
    assert to_multiset(totals) == to_multiset(expected)
    hot_key_df = totals.withColumn("task", spark_partition_id()).filter("n = 4000")
    assert hot_key_df.select("task").distinct().count() > 1
