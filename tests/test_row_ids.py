"""Tests for assigning IDs to rows that have no natural key."""

from unittest import mock

from pyspark.sql import functions as F

from roundcast.operators.sampling import with_row_ids


def test_ids_follow_content_hash_order_and_table_is_checkpointed_only_twice(
    spark, as_if_large
):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "if(id < 2000, NULL, id % 700) AS value"
    )
    df_class = type(df)
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        actual = with_row_ids(df)
    expected = df.orderBy(F.xxhash64(F.to_json(F.struct("value")))).collect()
    assert sorted(actual.collect()) == [
        (row_id, row.value) for row_id, row in enumerate(expected)
    ]
    assert (
        sum("value" in call.args[0].columns for call in checkpoint_spy.call_args_list)
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert with_row_ids(spark.range(0)).collect() == []
