"""Clean the prediction log, which can contain duplicates, failed requests and missing labels."""

from pyspark.sql import DataFrame

from roundcast.functions.scores import is_evaluable, is_scored


def deduplicate_predictions(prediction_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``prediction_id`` with the given columns.

    Rows sharing an id are exact duplicates, so only the selected columns need to be shuffled.
    """
    return prediction_log.select("prediction_id", *columns).distinct()


def get_scored_predictions(prediction_log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated predictions that have a probability, with model name and given columns."""
    return deduplicate_predictions(
        prediction_log.filter(is_scored()), "model_name", "probability", *columns
    )


def get_evaluable_predictions(prediction_log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated predictions that have both a probability and a label."""
    return deduplicate_predictions(
        prediction_log.filter(is_evaluable()),
        "model_name",
        "probability",
        "label",
        *columns
    )
