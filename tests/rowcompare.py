"""Helpers to compare collected rows with reference rows."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable(df):
    """Timestamps as epoch microseconds, so collected rows do not depend on time zones."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def _key(row):
    return repr(tuple("" if v is None else (round(v, 6) if isinstance(v, float) else v) for v in row))


def assert_same_rows(actual, expected, tol=1e-9):
    """Compare two row multisets; floats within a relative tolerance."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(r) for r in actual), key=_key)
    b = sorted((tuple(r) for r in expected), key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(u, v, rel_tol=tol, abs_tol=tol), (x, y)
            else:
                assert u == v, (x, y)
