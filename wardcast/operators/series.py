"""Regular daily series keyed by any set of columns.

Facts are reduced to (keys..., date) before any window runs, so a window partition holds one
series of a few thousand days however large the facts are; parallelism comes from the number
of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def exclude_category(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows whose ``col`` equals ``value`` exactly; NULLs are kept."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def slice_period(df: DataFrame, start, end, invert: bool = False, date: str = "date") -> DataFrame:
    """Keep rows whose ``date`` lies in the inclusive range [start, end], or outside it."""
    inside = F.col(date).between(F.lit(start), F.lit(end))
    return df.where(~inside if invert else inside)


def daily_counts(df: DataFrame, keys: Sequence[str], ts: str, name: str = "arrivals") -> DataFrame:
    """Rows per key and calendar date of ``ts`` (wall clock); only dates with rows appear."""
    return df.groupBy(*keys, F.to_date(F.col(ts)).alias("date")).agg(F.count(F.lit(1)).alias(name))


def date_spine(bounds: DataFrame, keys: Sequence[str], start: str = "first", end: str = "last") -> DataFrame:
    """One row per key and date from ``start`` to ``end`` inclusive; empty when start > end."""
    days = F.when(F.col(start) <= F.col(end), F.sequence(F.col(start), F.col(end))).otherwise(F.array())
    return bounds.select(*keys, F.explode(days).alias("date"))


def densify(
    daily: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    fill=0,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Put each series on a gap-free calendar from its first to its last date.

    Dates without a row get ``fill`` in every measure (``None`` leaves them NULL). ``bounds``
    (keys, first, last) overrides the range, e.g. a range taken before a filter.
    """
    if bounds is None:
        # Each row also stands for the empty days up to the next one, so the rows are read once.
        following = F.lead("date").over(series_window(keys))
        days = F.when(following > F.col("date"), F.sequence("date", F.date_sub(following, 1))).otherwise(F.array("date"))
        rows = daily.where(F.col("date").isNotNull()).select(*keys, F.col("date").alias("_own"), *measures, days.alias("_days"))
        rows = rows.select(*keys, "_own", *measures, F.explode("_days").alias("date"))
        out = rows.select(*keys, "date", *[F.when(F.col("date") == F.col("_own"), F.col(m)).alias(m) for m in measures])
    else:
        out = date_spine(bounds, keys).join(daily, [*keys, "date"], "left")
    if fill is not None:
        out = out.fillna(fill, subset=list(measures))
    return out.select(*keys, "date", *measures)


def drop_last_day(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop each series' latest date, treated as incomplete."""
    w = Window.partitionBy(*keys)
    return daily.withColumn("_last", F.max("date").over(w)).where(F.col("date") < F.col("_last")).drop("_last")


def extend_horizon(daily: DataFrame, keys: Sequence[str], value: str, days: int = 7) -> DataFrame:
    """Append ``days`` dates after each series' last date with a NULL ``value``."""
    last = daily.groupBy(*keys).agg(F.max("date").alias("_last"))
    future = last.select(
        *keys, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", days))).alias("date")
    )
    future = future.withColumn(value, F.lit(None).cast(daily.schema[value].dataType))
    others = [c for c in daily.columns if c not in (*keys, "date", value)]
    for c in others:
        future = future.withColumn(c, F.lit(None).cast(daily.schema[c].dataType))
    return daily.unionByName(future.select(*daily.columns))


def lag_col(col: str, k: int, keys: Sequence[str], order: str = "date") -> Column:
    """Value ``k`` rows earlier in the series."""
    return F.lag(F.col(col), k).over(series_window(keys, order))


def past_stat(col: str, n: int, keys: Sequence[str], stat: str = "mean", order: str = "date") -> Column:
    """Mean or sample std of the previous ``n`` rows, excluding the current one.

    NULL unless all ``n`` rows exist and are non-null, as a rolling window of size n would.
    """
    frame = series_window(keys, order).rowsBetween(-n, -1)
    value = F.avg(col) if stat == "mean" else F.stddev_samp(col)
    return F.when(F.count(F.col(col)).over(frame) == n, value.over(frame))


def trailing_mean(col: str, n: int, keys: Sequence[str], order: str = "date") -> Column:
    """Mean of the current row and the ``n - 1`` previous ones; NULL unless all are non-null."""
    frame = series_window(keys, order).rowsBetween(1 - n, 0)
    return F.when(F.count(F.col(col)).over(frame) == n, F.avg(F.col(col).cast("double")).over(frame))


def fill_forward_backward(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str = "date") -> DataFrame:
    """Fill each column with the latest earlier non-null value in its series, else the earliest
    later one. Only rows of ``df`` seed the fill.

    The later value comes from a running frame over descending dates: a frame up to the end would
    be gone through anew for every row."""
    fwd = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        *[c for c in df.columns if c not in cols],
        *[F.coalesce(F.last(c, True).over(fwd), F.last(c, True).over(bwd)).alias(c) for c in cols],
    ).select(*df.columns)


def horizon_rows(df: DataFrame, keys: Sequence[str], as_of, h: int = 7) -> DataFrame:
    """The first ``h`` rows on or after ``as_of`` per series, numbered 1..h as ``horizon_days``."""
    w = series_window(keys)
    return (
        df.where(F.col("date") >= F.lit(as_of))
        .withColumn("horizon_days", F.row_number().over(w))
        .where(F.col("horizon_days") <= h)
    )
