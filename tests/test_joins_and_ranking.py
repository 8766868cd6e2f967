import random

import pytest
from pyspark.sql import functions as F

from reelwise.functions.core import format_fixed_point, literal
from reelwise.operators import ranking
from reelwise.operators.joins import (
    MAX_LOCAL_LOAD,
    join_skewed,
    join_sliced,
    get_latest_by_key,
    sum_user_lists,
)
from reelwise.operators.ranking import top_k_unseen, number_rows, top_k
from tests.comparing import get_final_plan, collect_sorted_rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 30_000, numPartitions=6).selectExpr(
        "xxhash64(id) AS item", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_regular_join(spark, how):
    df = spark.createDataFrame(
        [(1, "a", 1), (1, None, 2), (None, "a", 3), (0, "", 4), (2, "b", 5)],
        "x int, y string, n int",
    )
    lookup_df = spark.createDataFrame(
        [(1, "a", 6), (1, "a", 7), (1, None, 8), (None, None, 9), (3, "c", 0)],
        "x int, y string, m int",
    )
    assert collect_sorted_rows(
        join_skewed(df, lookup_df, ["x", "y"], how)
    ) == collect_sorted_rows(df.join(lookup_df, ["x", "y"], how))


def test_skewed_join_splits_hot_key_between_two_aggregations(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        totals_df = skewed.groupBy("key").count()
        agg_expr = F.expr("max(item / count)")
        assert "skew=true" not in get_final_plan(
            skewed.join(totals_df, "key").groupBy("key").agg(agg_expr)
        )
        assert "skew=true" in get_final_plan(
            join_skewed(skewed, totals_df, "key").groupBy("key").agg(agg_expr)
        )


def test_sliced_join_distributes_long_list_across_tasks(spark, skewed):
    with settings(spark, SMALL_PARTITIONS_CONF):
        sizes_df = skewed.groupBy("key").agg(F.expr("count(*) AS list_size"))
        probe_df = sizes_df.filter("key < 2").selectExpr(
            "*", "explode(array(1, 2)) AS asker"
        )
        joined_df = join_sliced(
            probe_df, skewed.join(sizes_df, "key"), ["key"], "item", 100
        )
        rows_per_task = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id().alias("task")).count()
            )
        ]
    assert sum(rows_per_task) == 2 * skewed.filter("key < 2").count()
    assert max(rows_per_task) < sum(rows_per_task) / 8


def test_sum_user_lists_gives_same_totals_for_light_and_heavy_users(spark):
    entry_lists = [[("a", 1), ("b", 2)], [("a", 4)], []]
    rows = [
        (user, load, entries)
        for user, load in enumerate([3, MAX_LOCAL_LOAD + 1])
        for entries in entry_lists
    ]
    df = spark.createDataFrame(
        rows, "user_id int, load int, entries array<struct<item: string, value: int>>"
    )
    totals_df = sum_user_lists(df, "item", "sum(value) AS total")
    assert collect_sorted_rows(totals_df) == [
        (0, "a", 5),
        (0, "b", 2),
        (1, "a", 5),
        (1, "b", 2),
    ]


def test_top_k_limits_each_group_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_final_plan(
        top_k(skewed, ["key"], "item", 3, "rank")
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_number_rows_across_range_partitions_matches_window_function(
    spark, skewed, group
):
    partition_clause = "PARTITION BY key" if group else ""
    expected_df = skewed.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY item) AS n",
        f"count(*) OVER ({partition_clause}) AS size",
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert collect_sorted_rows(
            number_rows(skewed, ["item"], "n", group, "size")
        ) == collect_sorted_rows(expected_df)


def test_top_k_unseen_finds_items_at_any_rank(spark):
    rng = random.Random(0)
    items = rng.sample(range(50_000), 12_000)
    seen = {
        1: set(),
        2: set(items[:11_000:2]),
        3: set(items[:-2]),
        4: set(items),
        5: {-1, items[1]},
    }
    recommendations_df = top_k_unseen(
        spark.createDataFrame([(user,) for user in seen], "user_id bigint"),
        spark.createDataFrame(list(enumerate(items, 1)), "place bigint, item int"),
        spark.createDataFrame(
            [(user, item) for user in seen for item in seen[user]],
            "user_id bigint, item int",
        ),
        "item",
        3,
        "rank",
    )
    unseen = {
        user: [item for item in items if item not in seen[user]][:3] for user in seen
    }
    assert collect_sorted_rows(recommendations_df, "user_id", "rank", "item") == [
        (u, *ranked) for u in seen for ranked in enumerate(unseen[u], 1)
    ]


def test_get_latest_by_key_keeps_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, None), (2, 1, "only")],
        "key int, version int, text string",
    )
    assert collect_sorted_rows(
        get_latest_by_key(df, ["key"], "version", "count(*) AS rows")
    ) == [(1, 2, None, 2), (2, 1, "only", 1)]


def test_format_fixed_point_avoids_exponent_and_negative_zero(spark):
    values = [
        1.0,
        -1.0,
        0.0,
        -0.0,
        -1e-12,
        1e-10,
        -0.25,
        0.99999999996,
        0.8660254037844386,
    ]
    formatted_rows = (
        spark.createDataFrame([(value,) for value in values], "x double")
        .selectExpr(format_fixed_point("x", 10))
        .collect()
    )
    assert [row[0] for row in formatted_rows] == [f"{value:z.10f}" for value in values]


def test_literal_round_trips_special_characters(spark):
    texts = ["", "it's", '\\n"', "${env:HOME}", "a\nb", "\\u0041", "%_\\%", "\0🙂"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_only_oversized_lists_use_distributed_row_numbering(spark, monkeypatch):
    items_by_owner = {1: range(50), 2: range(20), 3: range(14), 4: range(1)}
    numbered_row_counts = []

    def number_rows_spy(df, *args):
        numbered_row_counts.append(df.count())
        return number_rows(df, *args)

    monkeypatch.setattr(ranking, "MAX_LOCAL_LIST", 20, raising=False)
    monkeypatch.setattr(ranking, "number_rows", number_rows_spy)
    rows = [
        (None, 0),
        *((owner, item) for owner, items in items_by_owner.items() for item in items),
    ]
    chunks_df = ranking.collect_sorted_chunks(
        spark.createDataFrame(rows, "owner bigint, item bigint"), "owner", ["-item"], 7
    )
    assert collect_sorted_rows(
        chunks_df, "owner", "chunk_no", "list_size", "entries.item"
    ) == [
        (owner, start // 7, len(items), list(items[::-1][start : start + 7]))
        for owner, items in items_by_owner.items()
        for start in items[::7]
    ]
    assert numbered_row_counts == [50]
