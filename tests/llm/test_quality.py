"""Test text statistics against SQL, and robust estimates against NumPy."""

import re

import numpy as np
import pytest

from roundcast.llm import quality, queries, statements
from roundcast.llm.robust_covariance import chi_squared_quantile, robust_estimates
from tests.llm import corpus


def test_chi_squared_quantiles():
    assert chi_squared_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_squared_quantile(0.999, 7) == pytest.approx(24.3219, abs=1e-4)


def test_estimates_are_robust_to_clustered_outliers(spark, as_if_large):
    rng = np.random.default_rng(0)
    inliers = {
        "a": rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 1600),
        None: rng.multivariate_normal([50, -3], [[4, -1], [-1, 1]], 1600),
    }
    outlier_means = {"a": [2, -2], None: [56, 1]}
    rows = [
        (group, *point)
        for group, points in inliers.items()
        for point in [*points, *rng.normal(outlier_means[group], 0.2, (400, 2))]
    ]
    points_df = corpus.table(spark, rows, "group string, x0 double, x1 double")
    estimates = robust_estimates(points_df, [0.001, 0.001]).collect()
    assert len(estimates) == 2
    for row in estimates:
        cholesky_factor = np.array([[row.factor0_0, 0], [row.factor1_0, row.factor1_1]])
        assert [row.mean0, row.mean1] == pytest.approx(
            inliers[row.group].mean(axis=0), abs=0.05
        )
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(
            np.cov(inliers[row.group].T), rel=0.12
        )


def test_text_statistics_match_known_counts(spark):
    expected_counts = {
        "a b c a b c d": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "x#\n \n \nx#\nx#\r\n\U0001f98a <>": (4, 10, 5, 1, 0),
        "": (0, 0, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    result_df = quality.compute_text_statistics(
        corpus.make_documents(spark, enumerate(expected_counts))
    ).orderBy("key")
    assert result_df.select(*quality.COUNT_COLUMNS).collect() == list(
        expected_counts.values()
    )


def test_detects_outliers_per_language_and_source(spark):
    def generate_spam_text(seed):
        return corpus.generate_text(seed, 100 + seed % 90).upper().replace(" ", "!! ")

    valid_rows = [
        (n, corpus.generate_text(n, 80 + 7 * n), "en", None) for n in range(45)
    ]
    valid_rows += [(100 + n, generate_spam_text(n), None, "adverts") for n in range(35)]
    valid_rows += [
        valid_rows[0],
        (None, corpus.generate_text(99, 300), "en", None),
        (200, generate_spam_text(1), "xx", "lone"),
    ]
    # These duplicates outnumber the group's valid documents and would dominate if all were counted.
    low_quality_rows = [(300 + n, generate_spam_text(2), "en", None) for n in range(60)]
    low_quality_rows += [
        (1, corpus.generate_text(7, 200).replace(" ", " | "), "en", None)
    ]
    low_quality_rows += [
        (400 + n, text)
        for n, text in enumerate([*corpus.EDGE_CASE_TEXTS, "la di da " * 50_000])
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.make_documents(spark, valid_rows + low_quality_rows)
    )
    results = quality.drop_low_quality(docs_df).collect()
    assert sorted((row[:4] for row in results), key=repr) == sorted(
        valid_rows, key=repr
    )
    corpus.assert_clashing_columns_preserved(results)


def test_small_groups_fall_back_to_language_then_corpus_estimates(spark):
    # Synthetic low-quality text.
    spam_text = corpus.generate_text(7, 200).upper().replace(" ", "!! ")
    valid_rows = [
        (n, corpus.generate_text(n, 80 + 7 * n), "en", "large") for n in range(45)
    ]
    valid_rows += [
        (50, corpus.generate_text(50, 200), "en", "small"),
        (51, corpus.generate_text(51, 200), None, None),
    ]
    low_quality_rows = [(100 + n, spam_text, "en", "small") for n in range(40)] + [
        (200, spam_text, None, None)
    ]
    results = quality.score_quality(
        corpus.make_documents(spark, valid_rows + low_quality_rows)
    ).collect()
    assert not any(row.base_failed for row in results)
    assert len(results) == len(valid_rows + low_quality_rows) and None not in {
        row.robust_distance for row in results
    }
    assert {row.doc_id for row in results if row.kept} == {row[0] for row in valid_rows}


def test_empty_input(spark):
    assert quality.score_quality(corpus.make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_labels(spark, small_folder):
    result_df = queries.quality_outliers(spark, small_folder)
    corpus.assert_matches_sql(result_df, statements.TEXT_STATISTICS_SQL, small_folder)
    labels_pdf = queries.read_table(spark, small_folder, "labels").toPandas()
    joined_pdf = result_df.where("NOT base_failed").toPandas().merge(labels_pdf)
    retention_rates = joined_pdf.groupby("quality")["kept"].mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1


def test_statistics_plan_tokenizes_once_without_python_udfs_or_shuffles(
    spark, tiny_folder
):
    statistics_df = quality.compute_text_statistics(
        queries.read_table(spark, tiny_folder, "documents")
    )
    plan = statistics_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Arrow|Exchange", plan
    )
