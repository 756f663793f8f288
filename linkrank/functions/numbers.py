"""Number rendering and validation for text exports.

Ranks are exported in plain decimal notation with the fewest digits that read
back as the same double and at least one digit after the point (``1.0``,
``0.575``). The JVM's own double-to-text conversion is not always the shortest
form, so rendering uses an Arrow-batched helper; it only runs on final output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.session import ship_by_value

ship_by_value(__name__)

# Text of a finite decimal number: optional sign, digits, optional point and fraction, optional exponent.
DECIMAL_TEXT_REGEX = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _shortest(value: float) -> str | None:
    if value is None or not np.isfinite(value):
        return None
    return np.format_float_positional(value, unique=True, trim="0")


@F.pandas_udf(T.StringType())
def _shortest_decimal_udf(values: pd.Series) -> pd.Series:
    return pd.Series([_shortest(v) for v in values.astype("float64")], dtype=object)


def shortest_decimal(value: Column) -> Column:
    """Plain decimal text of a double, shortest round-trip digits, NULL for NaN/infinity."""
    return _shortest_decimal_udf(value.cast("double"))


def parse_decimal(text: Column) -> Column:
    """Double from decimal text; NULL unless the text is a finite decimal number."""
    value = text.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(text.rlike(DECIMAL_TEXT_REGEX) & finite, value)
