"""Binary classification metrics, with 1 as the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The (label, prediction) pair for each cell of the confusion matrix.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def is_class(column: str) -> Column:
    """Check whether the column value is 0 or 1; null for null input."""
    return F.col(column).isin(0, 1)


def outcome_counts() -> list[Column]:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` from the ``label`` and ``prediction`` columns."""
    return [
        F.count_if(
            (F.col("label") == label) & (F.col("prediction") == prediction)
        ).alias(name)
        for name, (label, prediction) in OUTCOMES.items()
    ]


def outcome_total() -> Column:
    """Return the total record count across the four confusion matrix columns."""
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    return tn + fp + fn + tp


def scores() -> dict[str, Column]:
    """Compute accuracy, precision, recall, F1 and weighted F1 from the confusion matrix columns.

    An undefined metric, such as the precision of a model that never predicts 1, is null.
    """
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)

    def weighted_class_f1(n_correct: Column, support: Column) -> Column:
        return F.coalesce(
            F.try_divide(2 * n_correct, 2 * n_correct + fp + fn) * support, F.lit(0.0)
        )

    weighted_f1_sum = weighted_class_f1(tp, tp + fn) + weighted_class_f1(tn, tn + fp)
    return {
        "accuracy": F.try_divide(tp + tn, outcome_total()),
        "precision": precision,
        "recall": recall,
        "f1": F.try_divide(2 * precision * recall, precision + recall),
        "weighted_f1": F.try_divide(weighted_f1_sum, outcome_total()),
    }
