"""Small column-expression helpers shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def round_half_away(c: Column | str, decimals: int) -> Column:
    """Round to ``decimals`` places, halves away from zero (Spark's ``round``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, decimals)


def guarded_ratio(num: str, den: str, min_den: float) -> Column:
    """``num / den`` where ``den > min_den``, else NULL."""
    return F.when(F.col(den) > F.lit(min_den), F.col(num) / F.col(den))


def calendar_date(c: str = "ts") -> Column:
    return F.to_date(F.col(c))
