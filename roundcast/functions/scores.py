"""Column expressions for evaluating predictions: ``probability`` of a T win and a 0/1 ``label``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
# Clip probabilities this far from 0 and 1 so a confidently wrong prediction has finite log loss.
PROBABILITY_CLIP = 1e-15


def is_scored() -> Column:
    """Return whether the probability is valid. Failed calls give null, NaN or values outside [0, 1]."""
    return F.col("probability").isNotNull() & F.col("probability").between(0.0, 1.0)


def is_evaluable() -> Column:
    """Return whether the row has both a valid probability and a 0/1 label."""
    return is_scored() & F.col("label").isin(0, 1)


def predicts_t_win() -> Column:
    """Return whether the model predicts a T win. A probability of exactly 0.5 does not count."""
    return F.col("probability") > DECISION_THRESHOLD


def is_correct() -> Column:
    """Return whether the predicted class matches the label."""
    return predicts_t_win() == (F.col("label") == 1)


def winner_probability() -> Column:
    """Return the predicted probability of the actual winner."""
    probability = F.col("probability")
    return F.when(F.col("label") == 1, probability).otherwise(1.0 - probability)


def negative_log_likelihood(probability: Column) -> Column:
    """Return the log loss, given the predicted probability of the observed outcome."""
    clipped = F.least(
        F.greatest(probability, F.lit(PROBABILITY_CLIP)), F.lit(1 - PROBABILITY_CLIP)
    )
    return -F.log(clipped)


def squared_error() -> Column:
    """Return a prediction's squared error, the per-row term of the Brier score."""
    error = F.col("probability") - F.col("label")
    return error * error


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 on division by zero, as is conventional for precision, recall and F1."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
