"""Class-score arrays: best class, log-softmax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_class(scores: Column) -> Column:
    """0-based position of the greatest score; the first one wins ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def log_softmax(scores: Column) -> Column:
    """Scores to log-probabilities, shifted by the maximum for stability."""
    m = F.array_max(scores)
    log_sum = F.log(F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.exp(s - m)))
    return F.transform(scores, lambda s: s - m - log_sum)


def score_of(scores: Column, code: Column) -> Column:
    """The score at 0-based position ``code`` (null when out of range)."""
    return F.get(scores, code)
