"""Exact classification metrics per group of predictions.

Predictions have a ``probability`` in [0, 1] and a 0/1 ``label``. All metrics, including AUC, come
from one table of counts per distinct probability, and no group is sorted by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.functions.scores import (
    predicts_t_win,
    ratio_or_zero,
    negative_log_likelihood,
)
from roundcast.operators.ordered import BLOCK, sum_before

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "f1", "balanced_accuracy", "log_loss", "auc")
LABEL_COUNT_COLUMNS = ("positives", "negatives")
_CLASS_METRICS = ("precision", "recall", "f1")
# Blocks have equal width in log odds, so they are narrowest where high-confidence scores cluster.
_BLOCKS_PER_LOG_ODDS = 4096


def count_labels(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` in each group."""
    label = F.col("label")
    return predictions.groupBy(*keys).agg(
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    )


def _concordant_pairs(negatives_below: Column) -> Column:
    """Sum concordant pairs from per-score label counts, using doubles to avoid 64-bit overflow."""
    return F.sum(F.col("positives") * (negatives_below + F.col("negatives") / 2))


def area_under_curve(negatives_below: Column) -> Column:
    """Aggregate per-score label counts into AUC, the fraction of concordant pairs.

    Ties count as half. The result is null if only one label is present.
    """
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(_concordant_pairs(negatives_below), n_pairs)


def _confusion_and_loss_aggregates(
    positives: Column, negatives: Column
) -> list[Column]:
    """Build aggregate expressions for `CONFUSION_COLUMNS` and the total ``loss``."""
    probability = F.col("probability")

    def sum_if(count: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))

    loss = positives * negative_log_likelihood(
        probability
    ) + negatives * negative_log_likelihood(1.0 - probability)
    return [
        sum_if(positives, predicts_t_win()).alias("tp"),
        sum_if(negatives, predicts_t_win()).alias("fp"),
        sum_if(positives, ~predicts_t_win()).alias("fn"),
        sum_if(negatives, ~predicts_t_win()).alias("tn"),
        F.sum(loss).alias("loss"),
    ]


def _with_metrics(aggregates: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(name) for name in CONFUSION_COLUMNS)
    n_rows = tp + fp + fn + tn
    recall_1 = F.try_divide(tp, tp + fn)
    recall_0 = F.try_divide(tn, tn + fp)
    metrics = {
        "n_rows": n_rows,
        "accuracy": F.try_divide(tp + tn, n_rows),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "balanced_accuracy": F.coalesce((recall_1 + recall_0) / 2, recall_1, recall_0),
        "log_loss": F.try_divide("loss", n_rows),
    }
    return aggregates.withColumns(metrics).drop("loss")


def summarize(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, the `CONFUSION_COLUMNS` for class 1 and all `METRICS` per group.

    F1 is reported for class 1, and balanced accuracy is the mean recall of the labels present. For
    AUC, concordant pairs are first counted within each score block. Across blocks, every positive
    ranks above all negatives in preceding blocks.
    """
    log_odds = negative_log_likelihood(
        1.0 - F.col("probability")
    ) - negative_log_likelihood(F.col("probability"))
    positives = F.col("positives")
    negatives = F.col("negatives")
    blocks = (
        count_labels(predictions, [*keys, "probability"])
        .withColumn(BLOCK, F.floor(_BLOCKS_PER_LOG_ODDS * log_odds))
        .withColumn("below", sum_before(negatives, [*keys, BLOCK], ["probability"]))
        .groupBy(*keys, BLOCK)
        .agg(
            *_confusion_and_loss_aggregates(positives, negatives),
            _concordant_pairs(F.col("below")).alias("pairs"),
        )
    )
    n_pos = (F.col("tp") + F.col("fn")).cast("double")
    n_neg = F.col("fp") + F.col("tn")
    auc = F.try_divide(
        F.sum(F.col("pairs") + n_pos * F.col("below")), F.sum(n_pos) * F.sum(n_neg)
    )
    return _with_metrics(
        blocks.withColumn("below", sum_before(n_neg, keys, [BLOCK]))
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in (*CONFUSION_COLUMNS, "loss")),
            auc.alias("auc"),
        )
        .fillna(0, list(CONFUSION_COLUMNS))
    )


def summarize_without_auc(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute all `summarize` metrics except AUC in a single pass with no sort."""
    label = F.col("label")
    return _with_metrics(
        predictions.groupBy(*keys).agg(
            *_confusion_and_loss_aggregates(label, 1 - label)
        )
    )


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    """Build one class's metrics, which are null if it appears in neither labels nor predictions."""
    tp = F.col(tp_col)
    predicted = tp + F.col(fp_col)
    support = tp + F.col(fn_col)
    metrics = {
        "precision": ratio_or_zero(tp, predicted),
        "recall": ratio_or_zero(tp, support),
        "f1": ratio_or_zero(2 * tp, predicted + support),
        "support": support,
    }
    return {
        name: F.when(predicted + support > 0, metric)
        for name, metric in metrics.items()
    }


def _report_entries() -> dict[str, dict[str, Column]]:
    """Build the classification report entries as expressions over the output of `summarize`."""
    class_0 = _class_metrics("tn", "fn", "fp")
    class_1 = _class_metrics("tp", "fp", "fn")
    n_rows = F.col("n_rows")
    macro, weighted = {}, {}
    for name in _CLASS_METRICS:
        macro[name] = F.coalesce(
            (class_0[name] + class_1[name]) / 2, class_0[name], class_1[name]
        )
        terms = [
            F.coalesce(metrics[name] * metrics["support"], F.lit(0.0))
            for metrics in (class_0, class_1)
        ]
        weighted[name] = F.try_divide(terms[0] + terms[1], n_rows)
    return {
        "0": class_0,
        "1": class_1,
        "macro avg": {**macro, "support": n_rows},
        "weighted avg": {**weighted, "support": n_rows},
    }


def _inline_rows(rows: Sequence[dict[str, Column]]) -> Column:
    structs = (
        F.struct(*(column.alias(name) for name, column in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))


def build_classification_report(
    summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Report precision, recall, F1 and support per class, with macro and weighted averages."""
    entries = [
        {"entry": F.lit(entry), **metrics}
        for entry, metrics in _report_entries().items()
    ]
    report = summary.select(*keys, _inline_rows(entries), "accuracy")
    return report.filter(F.col("support").isNotNull())


def build_detailed_report(summary: DataFrame) -> DataFrame:
    """Build one model's classification report with the underlying counts, AUC and log loss."""
    tp, fp, fn, tn = (F.col(name) for name in CONFUSION_COLUMNS)

    def select_count(count_0: Column, count_1: Column) -> Column:
        entry = F.col("entry")
        return (
            F.when(entry == "0", count_0)
            .when(entry == "1", count_1)
            .otherwise(count_0 + count_1)
        )

    passthrough_cols = [*CONFUSION_COLUMNS, "auc", "log_loss"]
    return build_classification_report(
        summary.filter("n_rows > 0"), passthrough_cols
    ).select(
        "entry",
        "support",
        select_count(tn + fn, tp + fp).alias("n_predicted"),
        select_count(tn, tp).alias("n_right"),
        *_CLASS_METRICS,
        "accuracy",
        "auc",
        "log_loss",
    )


def build_metrics_table(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build a transposed classification report, with accuracy and AUC on every row."""
    entries = _report_entries()
    titles = {
        "precision": "precision",
        "recall": "recall",
        "f1": "f1-score",
        "support": "support",
    }
    rows = [
        {
            "metric": F.lit(title),
            "class_0": entries["0"][name].cast("double"),
            "class_1": entries["1"][name].cast("double"),
            "accuracy": F.col("accuracy"),
            "macro_avg": entries["macro avg"][name].cast("double"),
            "weighted_avg": entries["weighted avg"][name].cast("double"),
        }
        for name, title in titles.items()
    ]
    return summary.select(*keys, _inline_rows(rows), "auc")
