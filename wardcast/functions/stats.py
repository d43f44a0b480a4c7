"""Aggregate expressions that never throw on degenerate input.

With ANSI mode on, Spark raises on a division by zero; ``corr`` of a constant column is a
division by zero. These helpers return NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; NULL when either is constant
    or fewer than two rows exist."""
    # The regr_* aggregates already use only rows where both sides are non-null.
    xd, yd = x.cast("double"), y.cast("double")
    sxx, syy = F.regr_sxx(yd, xd), F.regr_syy(yd, xd)
    return F.when(
        (F.regr_count(yd, xd) >= 2) & (sxx > 0) & (syy > 0), F.try_divide(F.regr_sxy(yd, xd), F.sqrt(sxx * syy))
    )


def pearson_sql(a: str, b: str) -> str:
    """``pearson`` of columns ``a`` and ``b`` as one SQL expression (one call to build, however many
    pairs a job correlates)."""
    x, y = f"CAST(`{a}` AS DOUBLE)", f"CAST(`{b}` AS DOUBLE)"
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))) END"
    )


def adjusted_skew(x: Column) -> Column:
    """Adjusted Fisher-Pearson skewness g1 * sqrt(n(n-1)) / (n-2); 0 for a constant series and
    NULL for fewer than three values."""
    n = F.count(x)
    g1 = F.skewness(x)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.stddev_pop(x) == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def mape_pct(actual: Column, forecast: Column) -> Column:
    """Mean of |actual - forecast| / actual * 100 over rows with a non-zero actual."""
    a, f = actual.cast("double"), forecast.cast("double")
    return F.avg(F.when(a != 0, F.abs(a - f) / a * 100))


def mean_abs(err: Column) -> Column:
    return F.avg(F.abs(err.cast("double")))


def rmse(err: Column) -> Column:
    e = err.cast("double")
    return F.sqrt(F.avg(e * e))
