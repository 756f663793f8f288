"""Unicode caseless matching of titles, which SQL functions don't offer."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.session import ship_by_value

ship_by_value(__name__)


@F.pandas_udf(T.StringType())
def _folded(texts: pd.Series) -> pd.Series:
    # Folding can undo a decomposition, hence one before and one after.
    return texts.str.normalize("NFD").str.casefold().str.normalize("NFD")


def caseless_form(text: Column) -> Column:
    """Equal for texts that are canonical caseless matches; accents and punctuation still count."""
    return _folded(text)
