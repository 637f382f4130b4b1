"""Tests for joins and deduplication."""

import pytest

from hearthstat.operators import relational
from hearthstat.operators.chains import resolve_chains
from hearthstat.operators.skew import join_many_to_one
from hearthstat.runtime import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.support import create_df, rows, session_with


def test_keep_first_returns_entire_first_row_including_nulls(spark):
    df = create_df(
        spark,
        "row_id long, k int, a int, b string",
        [(5, 1, 7, "x"), (2, 1, None, "y")],
    )
    deduplicated_df = relational.keep_first(df, ["k"], copies="count(*)")
    assert rows(deduplicated_df) == [(1, 2, None, "y", 2)]


def test_drop_non_unique_keys_drops_all_rows_with_duplicate_keys(spark):
    df = create_df(spark, "x int, k int", [(1, 1), (1, 1), (None, 2), (4, 3), (5, 3)])
    assert rows(relational.drop_non_unique_keys(df, ["k"])) == [(None, 2)]


def test_lookup_first_does_not_fan_out_or_match_null_keys(spark):
    left_df = create_df(spark, "k int", [1, 1, 2, None])
    lookup_rows = [(9, 1, "late"), (3, 1, "first"), (1, None, "?")]
    right_df = create_df(spark, "row_id long, k int, x string", lookup_rows)
    actual = rows(relational.lookup_first(left_df, right_df, ["k"]))
    assert actual == [(None, None), (1, "first"), (1, "first"), (2, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark, how):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    session = session_with(spark, {MAX_GROUP_ROWS: 1000, **conf})
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS k"
    skewed_df = session.range(0, 9000, 1, 16).selectExpr(key_expr, "id")
    lookup_df = session.range(0, 9000, 2).selectExpr("int(id) AS k", "-id AS x")
    joined_df = join_many_to_one(skewed_df, lookup_df, ["k"], how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "k", how))
    counts_df = (
        joined_df.selectExpr("k", "spark_partition_id() AS task")
        .groupBy("k", "task")
        .count()
    )
    assert max(rows(counts_df, "count")) < (1500,)


def test_join_group_stats_spreads_hot_key_across_partitions_above_broadcast_limit(
    spark,
):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    session = session_with(
        spark, {MAX_GROUP_ROWS: 1000, MAX_BROADCAST_BYTES: 0, **conf}
    )
    skewed_df = session.range(0, 9000, 1, 16).selectExpr("if(id % 3 = 0, 0, id) AS k")
    joined_df = relational.join_group_stats(
        skewed_df, skewed_df.groupBy("k").count(), ["k"]
    )
    row_partitions = joined_df.selectExpr(
        "`count` AS size", "spark_partition_id() AS task"
    ).toPandas()
    hot_key_counts = row_partitions.query("size == 3000")["task"].value_counts()
    assert hot_key_counts.sum() == 3000 and hot_key_counts.max() < 1500


def test_coalesce_tables_prefers_earlier_tables_even_with_nulls(spark):
    dfs = [
        create_df(spark, "k int, x int", data)
        for data in ([(1, None)], [(1, 5), (2, 6)])
    ]
    assert rows(relational.coalesce_tables(dfs, ["k"])) == [(1, None), (2, 6)]


def test_join_modules_matches_full_outer_join(spark):
    left_df = create_df(spark, "k int, a int", [(1, 10), (2, None)])
    right_df = create_df(spark, "b string, k int", [("x", 1), ("y", 3)])
    assert rows(relational.join_modules([left_df, right_df], ["k"])) == rows(
        left_df.join(right_df, "k", "full")
    )


def test_union_by_name_aligns_columns_and_fills_missing_with_null(spark):
    dfs = [
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "c int, a int", [(3, 4)]),
    ]
    assert rows(relational.union_by_name(dfs)) == [(1, 2, None), (4, None, 3)]


def test_join_group_stats_with_and_without_keys(either):
    df = create_df(either, "k int", [*range(5), None])
    squares_df = create_df(
        either, "k int, square int", [(k, k * k) for k in range(1, 6)]
    )
    expected = [(None, None), (0, None), (1, 1), (2, 4), (3, 9), (4, 16)]
    assert rows(relational.join_group_stats(df, squares_df, ["k"])) == expected
    assert set(
        rows(
            relational.join_group_stats(df, squares_df.selectExpr("max(k) AS m"), []),
            "m",
        )
    ) == {(5,)}


def test_overrides_replace_all_matching_rows_and_insert_new_keys(spark):
    df = create_df(spark, "k int, x int", [(1, 1), (1, 2), (2, 3), (None, 4)])
    overrides_df = create_df(spark, "k int, x int", [(1, None), (5, 6), (5, 6)])
    expected = [(None, 4), (1, None), (2, 3), (5, 6), (5, 6)]
    assert rows(relational.apply_overrides(df, overrides_df, ["k"])) == expected


def test_copy_donor_rows_is_not_transitive(spark):
    prices_df = create_df(spark, "crop string, price int", [("Yam", 5)])
    donors_df = create_df(
        spark, "target string, donor string", [("Taro", "Yam"), ("Eddo", "Taro")]
    )
    assert rows(relational.copy_donor_rows(prices_df, donors_df, "crop")) == [
        ("Taro", 5)
    ]


def test_complete_grid_adds_missing_key_combinations(spark):
    df = create_df(
        spark, "a int, b string, c string, n long, x double", [(1, "p", "q", 4, 0.5)]
    )
    grid_df = relational.complete_grid(
        df, {"a": [1, 2], ("b", "c"): [("p", "q")]}, counts=["n"]
    )
    assert rows(grid_df) == [(1, "p", "q", 4, 0.5), (2, "p", "q", 0, None)]


def test_resolve_chains_finds_root_of_long_chain_and_returns_null_for_cycles(either):
    chain_edges = [(f"n{i}", f"n{i - 1}") for i in range(1, 41)]
    cycle_edges = [("a", "b"), ("b", "a"), ("into", "a"), ("self", "self")]
    actual = rows(
        resolve_chains(
            create_df(either, "source string, target string", chain_edges + cycle_edges)
        )
    )
    expected = [(f"n{i}", "n0", i) for i in range(1, 41)]
    expected += [(node, None, None) for node, _ in cycle_edges]
    assert actual == sorted(expected)
