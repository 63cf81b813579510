"""Tests for upserting rows into a table by key."""

from settlewatch.operators.merge import upsert

TARGET_ROWS = [("kept", 1, 1, 1), ("changed", 1, 1, 1)]
TARGET_SCHEMA = "id string, born int, a int, b int"


def test_upsert_overwrites_supplied_columns_including_nulls_and_is_idempotent(spark):
    updates_df = spark.createDataFrame(
        [("changed", 2, None), ("new", 2, 2)], "id string, born int, a int"
    )
    merged_df = upsert(
        spark.createDataFrame(TARGET_ROWS, TARGET_SCHEMA),
        updates_df,
        ["id"],
        insert_only=["born"],
    )
    assert sorted(merged_df.collect()) == [
        ("changed", 1, None, 1),
        ("kept", 1, 1, 1),
        ("new", 2, 2, None),
    ]
    assert sorted(
        upsert(merged_df, updates_df, ["id"], insert_only=["born"]).collect()
    ) == sorted(merged_df.collect())


def test_upsert_updates_only_columns_listed_per_row(spark):
    updates_df = spark.createDataFrame(
        [("changed", 9, None, ["b"]), ("kept", 9, 9, [])],
        "id string, a int, b int, sets array<string>",
    )
    merged_df = upsert(
        spark.createDataFrame(TARGET_ROWS, TARGET_SCHEMA),
        updates_df,
        ["id"],
        supplied="sets",
    )
    assert sorted(merged_df.collect()) == [("changed", 1, 1, None), ("kept", 1, 1, 1)]
