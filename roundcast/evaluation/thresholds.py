"""Classification performance at decision thresholds other than 0.5."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.evaluation.metrics import LABEL_COUNT_COLUMNS, count_labels
from roundcast.operators.ordered import with_running_sums


def compute_cumulative_label_counts(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `count_labels` per distinct probability, adding exclusive running sums and group totals."""
    counts = count_labels(predictions, [*keys, "probability"])
    return with_running_sums(counts, keys, ["probability"], LABEL_COUNT_COLUMNS)


def roc_curve(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct probability.

    At each point, predictions at or above ``threshold`` are classified as positive.
    """
    positives = F.col("positives_total")
    negatives = F.col("negatives_total")
    tp = positives - F.col("positives_before")
    fp = negatives - F.col("negatives_before")
    return compute_cumulative_label_counts(predictions, keys).select(
        *keys,
        F.col("probability").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, positives).alias("tpr"),
        F.try_divide(fp, negatives).alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
    )


def find_best_threshold(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Find the threshold that maximizes balanced accuracy for each group with both labels.

    Predictions strictly above the threshold are classified as positive. Candidates are compared
    with exact integer arithmetic so rounding cannot break a tie; ties go to the lowest threshold.
    """
    positives = F.col("positives_total")
    negatives = F.col("negatives_total")
    fn = F.col("positives_before") + F.col("positives")
    tn = F.col("negatives_before") + F.col("negatives")
    tp, fp = positives - fn, negatives - tn
    objective = (
        tp.cast("decimal(18, 0)") * negatives + tn.cast("decimal(18, 0)") * positives
    )
    candidate = F.struct(
        F.col("probability").alias("threshold"),
        ((tp / positives + tn / negatives) / 2).alias("balanced_accuracy"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
    )
    return (
        compute_cumulative_label_counts(predictions, keys)
        .filter((positives > 0) & (negatives > 0))
        .groupBy(*keys)
        .agg(
            F.max_by(candidate, F.struct(objective, -F.col("probability"))).alias(
                "best"
            )
        )
        .select(*keys, "best.*")
    )
