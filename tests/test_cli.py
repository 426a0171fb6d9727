"""End-to-end CLI tests, from telemetry input to model scores."""

import json

import pytest

from roundcast.cli import main
from roundcast.extraction.incremental import FeatureStore
from roundcast.plans.sql import load_statement
from roundcast.sources.revisions import RevisionTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import add_part_file, make_example_match, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_scoring_pipeline_end_to_end(spark, tiny_folder, tmp_path, capsys):
    checks_path, csv_path, model_path, scores_path = (
        f"{tmp_path}/step-{step}" for step in range(4)
    )
    assert main(["validate", tiny_folder, checks_path]) == 0
    assert main(["extract", tiny_folder, csv_path, "--no-hindsight"]) == 0
    assert (
        main(["baseline", csv_path, model_path, "--parameters", '{"n_estimators": 2}'])
        == 0
    )
    assert main(["score", tiny_folder, model_path, scores_path]) == 0
    assert main(["evaluate", model_path, csv_path]) == 0
    assert main(["explain", model_path, csv_path, f"{tmp_path}/effects"]) == 0
    assert main(["importance", model_path, "--top", "16"]) == 0
    assert "round_time_left" in capsys.readouterr().out
    scored = spark.read.parquet(scores_path).toPandas()
    assert len(scored) and scored["probability"].between(0, 1).all()
    assert not scored.loc[scored["is_bomb_planted"] == 0, "bomb_site"].any()


def test_named_query(spark, tiny_folder, tmp_path):
    assert main(["query", "trade_kills", tiny_folder, "--output", str(tmp_path)]) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), load_statement("trade_kills"), tiny_folder
    )


def test_stream_and_upsert_then_compact(spark, messy_folder, tmp_path):
    stream_path = f"{tmp_path}/streamed"
    store_path = f"{tmp_path}/stored"
    assert main(["stream", "features", messy_folder, stream_path]) == 0
    assert main(["upsert", messy_folder, store_path]) == 0
    assert main(["compact", stream_path]) == main(["compact", store_path]) == 0
    for actual, query_name in [
        (RevisionTable.open(spark, stream_path).read(), "stream_match_features"),
        (FeatureStore(spark, store_path).read(), "upsert_feature_table"),
    ]:
        assert_matches_sql(actual, load_statement(query_name), messy_folder)


def test_missing_input_logs_error_and_returns_nonzero(tmp_path, caplog):
    assert main(["extract", str(tmp_path), f"{tmp_path}/csv"]) == 1
    assert "not found" in caplog.text


def test_compaction_drops_features_of_superseded_uploads(spark, tmp_path):
    folder = write_tables(tmp_path / "in")
    store = FeatureStore(spark, f"{tmp_path}/store")
    for match_id in (1, 2):
        for name, rows in make_example_match(match_id).items():
            add_part_file(folder, name, rows)
        assert main(["upsert", folder, f"{tmp_path}/store"]) == 0
    rows_before = store.read().collect()
    assert store.revisions.read().count() == 12
    assert main(["compact", f"{tmp_path}/store"]) == 0
    assert store.revisions.read().count() == 7
    assert_same_rows(store.read(), rows_before)
