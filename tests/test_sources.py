"""Tests for table and CSV I/O, revision tables and scratch storage."""

import csv
import json
import math
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from roundcast.sources import scratch
from roundcast.sources.revisions import RevisionTable
from roundcast.sources.schemas import SchemaError
from roundcast.sources.tables import read_table, write_table
from tests.compare import assert_same_rows
from tests.made_up import frame


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="table round_start not found"):
        read_table(spark, str(tmp_path), "round_start")


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    spark.sql("SELECT 1L AS match_id, 'x' AS tick").write.parquet(
        f"{tmp_path}/round_start.parquet"
    )
    with pytest.raises(
        SchemaError, match="tick is string, not bigint; column round is missing"
    ):
        read_table(spark, str(tmp_path), "round_start")


def test_read_widens_types_ignores_case_and_drops_extra_columns(spark, tmp_path):
    source_df = spark.sql("SELECT 7 AS match_id, 64 AS TICK, 1S AS round, 'x' AS extra")
    source_df.write.parquet(f"{tmp_path}/round_start.parquet")
    round_starts = read_table(spark, str(tmp_path), "round_start")
    assert round_starts.dtypes == [
        ("match_id", "bigint"),
        ("tick", "bigint"),
        ("round", "int"),
    ]
    assert round_starts.collect() == [(7, 64, 1)]


def test_write_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path))
    write_table(spark.range(2), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2
    notes = tmp_path / "notes.txt"
    notes.write_text("mine")
    for existing_path in (tmp_path, notes):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(1), str(existing_path))
    assert notes.read_text() == "mine"


def test_revisions_upsert_by_key_and_survive_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = RevisionTable(spark, str(tmp_path), ["key"], schema)
    assert table.read().collect() == []
    assert table.commit(
        spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], schema), 0
    )
    assert table.commit(spark.createDataFrame([("a", 5), (None, 6)], schema), 1)
    assert not table.commit(spark.createDataFrame([("a", 7)], schema), 1)
    assert_same_rows(table.read(), [("a", 5), (None, 6), ("b", 4)])

    RevisionTable.open(spark, str(tmp_path)).compact()
    table.commit(spark.createDataFrame([("b", 8)], schema), 2)
    current_df = RevisionTable.open(spark, str(tmp_path)).read()
    assert_same_rows(current_df, [("a", 5), (None, 6), ("b", 8)])
    assert len({path.rsplit("/", 2)[1] for path in current_df.inputFiles()}) == 2


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = RevisionTable(spark, str(tmp_path), schema="id bigint")
    with pytest.raises(Exception, match="lost"):
        table.commit(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "lost").isNull()), 0
        )
    assert table.last_revision() == -1
    table.commit(spark.range(8), 0)
    assert table.read().count() == 8


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("key", "n_batches"), [([], 18), (["key"], 50)])
def test_scanned_folder_count_stays_bounded_across_batches(
    spark, tmp_path, key, n_batches
):
    table = RevisionTable(spark, str(tmp_path), key, "key int, value int")
    expected = []
    for revision in range(n_batches):
        table.commit(
            spark.sql(f"SELECT {revision % 7} AS key, {revision} AS value"), revision
        )
        expected.append((revision % 7, revision))
        if revision == 5 and not key:
            table.compact()
        assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 8
    assert_same_rows(table.read(), expected[-7:] if key else expected)
