"""Missing value handling. The stage tables and the model fill unknown values with zero."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TEXT = "0"


def is_finite(value: Column) -> Column:
    """Check that the value is not NaN or infinite; null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.coalesce(finite_or_null(value), F.lit(0.0))


def finite_or_zero_array(columns: Sequence[str]) -> Column:
    """Combine numeric or boolean columns into an array of doubles, applying ``finite_or_zero``."""
    cast_exprs = ", ".join(f"CAST(`{name}` AS DOUBLE)" for name in columns)
    return F.transform(F.expr(f"array({cast_exprs})"), finite_or_zero)
