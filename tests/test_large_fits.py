"""Tests for fitting MLlib-equivalent trees on large tables with fewer passes over the data."""

from threading import Barrier

import pytest

from roundcast.learning import boosting
from roundcast.learning.encoding import ModelColumns
from roundcast.learning.inspection import compute_loss_curve
from roundcast.learning.parameters import TreeParameters

COLUMNS = ModelColumns("won", ("smooth", "few", "gappy", "constant"))
PARAMETERS = TreeParameters(n_estimators=3, min_data_in_leaf=200)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(160_000).selectExpr(
        "id AS row_id",
        "sin(id) AS smooth",
        "id % 7 - 3 AS few",
        "if(id % 11 = 0, NULL, id % 1000) AS gappy",
        "1 AS constant",
        "int(sin(id) + id % 7 / 5 + id % 1000 / 900 > pmod(hash(id), 400) / 80 - 1.5) AS won",
    )


def test_fits_on_disjoint_subsets_of_large_table_run_concurrently(spark):
    barrier = Barrier(9, timeout=30)
    arrival_indices = boosting.fit_concurrently(
        spark, 10**9, lambda _: barrier.wait(), range(9), True
    )
    assert sorted(arrival_indices) == list(range(9))
