"""Equal-frequency bins from mergeable quantile sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.operators.lookup import join_lookup, measure_table_bytes
from roundcast.sources.scratch import checkpoint

# The sketch places every edge within 1/10,000 of the rows from its true rank.
SKETCH_ACCURACY = 10_000


def _quantile_fractions(n_fractions: int, n_parts: int) -> Column:
    return F.expr(
        f"array({', '.join(f'{i + 1}D / {n_parts}' for i in range(n_fractions))})"
    )


def bin_edges(value: str, n_bins: int) -> Column:
    """An aggregate for the sorted array of the ``n_bins - 1`` inner edges; null without values."""
    return F.percentile_approx(
        value, _quantile_fractions(n_bins - 1, n_bins), SKETCH_ACCURACY
    )


def balanced_edges(value: str, label: str, n_bins: int) -> Column:
    """Like `bin_edges`, with half of the edges from each 0/1 label, however rare it is."""
    fractions = _quantile_fractions(n_bins // 2, n_bins // 2)
    of_labels = (F.when(F.col(label) == own, F.col(value)) for own in (0, 1))
    quantiles = (
        F.percentile_approx(values, fractions, SKETCH_ACCURACY) for values in of_labels
    )
    return F.slice(F.sort_array(F.concat(*quantiles)), 1, n_bins - 1)


def with_bins(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    bits: int,
    label: str | None = None,
) -> DataFrame:
    """Add ``bin``, which rises with ``value`` and cuts each group into ``2**bits`` equal parts.

    Equal values always share a bin, and a value frequent enough to be several edges gets a bin
    to itself. With a ``label`` the edges are `balanced_edges`. ``rows`` is read twice.
    """
    cuts = balanced_edges(value, label, 2**bits) if label else bin_edges(value, 2**bits)
    edges = checkpoint(rows.groupBy(*keys).agg(cuts.alias("_edges")))
    binned = join_lookup(rows, edges, keys, measure_table_bytes(edges)).withColumn(
        "bin", F.lit(0)
    )

    # A binary search for the number of edges below the value, unrolled so that it is compiled.
    position = F.col("bin")
    for step in (2**bit for bit in reversed(range(bits))):
        is_above = F.get("_edges", position + (step - 1)) < F.col(value)
        binned = binned.withColumn(
            "bin", F.when(is_above, position + step).otherwise(position)
        )
    is_repeated_edge = F.get("_edges", position + 1) == F.col(value)
    own_bin = F.when(is_repeated_edge, position + 1).otherwise(position)
    return binned.select(*rows.columns, own_bin.alias("bin"))
