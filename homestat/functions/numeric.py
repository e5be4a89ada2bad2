"""Numeric Column builders with the market tables' division rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b for row KPIs: signed infinity when only b is 0, null for 0/0 or nulls.

    Plain ``/`` raises on a zero divisor under ANSI mode and ``try_divide``
    would give null, which is wrong here: a zero-sales row has infinite
    months of supply and still takes part in rankings.
    """
    a = _col(a).cast("double")
    b = _col(b).cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, nan_to_null(a / b))
        .when(a != 0, F.signum(a) * F.lit(INF))
    )


def inverse(c: Column | str) -> Column:
    """1 / x with 1/infinity = 0 and 1/0 = +infinity (used for ranking supply)."""
    c = _col(c).cast("double")
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c == 0, F.lit(INF))
        .when(F.abs(c) == INF, F.lit(0.0))
        .otherwise(F.lit(1.0) / c)
    )


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Limit to [lo, hi]; null stays null (``greatest``/``least`` skip nulls)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def sign_of_change(current: Column | str, previous: Column | str) -> Column:
    """-1, 0 or +1 for the move from previous to current; null if either is null."""
    return F.signum(_col(current) - _col(previous))
