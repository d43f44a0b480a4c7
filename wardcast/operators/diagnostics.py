"""Time-series diagnostics per series: additive decomposition, ACF, PACF, correlations.

Each statistic is a window or aggregate over one series; the number of series sets the
parallelism. The PACF recursion runs on the 30-value ACF array with SQL higher-order
functions, so no series ever leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.stats import pearson_sql


def decompose(series: DataFrame, keys: Sequence[str], value: str, period: int = 7) -> DataFrame:
    """Additive split into a centred moving-average trend, a per-phase seasonal pattern that sums
    to zero over the period, and a residual. Trend is NULL for the first and last period // 2 rows."""
    half = period // 2
    w = Window.partitionBy(*keys).orderBy("date")
    frame = w.rowsBetween(-half, half)
    y = F.col(value).cast("double")
    base = series.select(*keys, "date", y.alias("y")).withColumn("_t", F.row_number().over(w) - 1)
    base = base.withColumn(
        "trend", F.when(F.count("y").over(frame) == period, F.avg("y").over(frame))
    ).withColumn("_phase", F.col("_t") % period)
    phase_means = base.groupBy(*keys, "_phase").agg(F.avg(F.col("y") - F.col("trend")).alias("_pm"))
    centred = phase_means.withColumn(
        "seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(*keys))
    ).drop("_pm")
    out = base.join(centred, [*keys, "_phase"], "left")
    return out.select(
        *keys, "date", "y", "trend", "seasonal",
        F.when(F.col("trend").isNotNull(), F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )


def decomposition_summary(decomposed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Seasonal amplitude (max - min) and sample spreads of trend and residual."""
    return decomposed.groupBy(*keys).agg(
        (F.max("seasonal") - F.min("seasonal")).alias("seasonal_amplitude"),
        F.stddev_samp("trend").alias("trend_std"),
        F.stddev_samp("residual").alias("residual_std"),
    )


def acf_arrays(series: DataFrame, keys: Sequence[str], value: str, lags: int = 30) -> DataFrame:
    """Per series: ``n`` and ``acf`` = [r_0 .. r_lags] with r_k = sum z_t z_(t-k) / sum z_t^2,
    z = y - mean(y). All r_k are NULL when every z is 0."""
    w_all = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy("date")
    z = series.select(*keys, "date", (F.col(value) - F.avg(value).over(w_all)).alias("z"))
    prods = z.select(*keys, *[(F.col("z") * F.lag("z", k).over(w)).alias(f"_p{k}") for k in range(lags + 1)])
    sums = prods.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(lags + 1)])
    r = F.array(*[F.when(F.col("_s0") > 0, F.coalesce(F.col(f"_s{k}"), F.lit(0.0)) / F.col("_s0")) for k in range(lags + 1)])
    return sums.select(*keys, "n", r.alias("acf"))


def acf_rows(arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per lag with its 95% band 1.96 * sqrt((1 + 2 * sum_{0<j<k} r_j^2) / n)."""
    rows = arrays.select(*keys, "n", F.posexplode("acf").alias("lag", "acf"))
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.sum(F.when(F.col("lag") > 0, F.col("acf") * F.col("acf")).otherwise(0.0)).over(w)
    band = F.when(F.col("lag") > 0, 1.96 * F.sqrt((1 + 2 * F.coalesce(prior, F.lit(0.0))) / F.col("n")))
    return rows.select(*keys, F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"))


def _sum_products(arr: str, rhs_index: str) -> str:
    return f"aggregate(transform({arr}, (q, j) -> q * element_at(r, {rhs_index})), 0D, (s, x) -> s + x)"


def pacf_expr(r: str = "r") -> Column:
    """Durbin-Levinson recursion over the ACF array ``r`` = [r_1 .. r_K]; returns [phi_11 .. phi_KK].

    phi_kk = (r_k - sum_j phi_(k-1,j) r_(k-j)) / (1 - sum_j phi_(k-1,j) r_j), and
    phi_kj = phi_(k-1,j) - phi_kk * phi_(k-1,k-j). A zero denominator gives NULL from that lag on.
    """
    num = f"(element_at(r, k) - {_sum_products('acc.phi', 'k - j - 1')})"
    den = f"(1D - {_sum_products('acc.phi', 'j + 1')})"
    # phi_kk is computed once per step and bound to `kk` through a one-element transform.
    step = (
        f"(acc, k) -> element_at(transform(array(try_divide({num}, {den})), kk -> named_struct("
        "'phi', concat(transform(acc.phi, (p, i) -> p - kk * element_at(acc.phi, k - i - 1)), array(kk)), "
        "'out', concat(acc.out, array(kk)))), 1)"
    )
    init = "named_struct('phi', cast(array() AS array<double>), 'out', cast(array() AS array<double>))"
    return F.expr(f"aggregate(sequence(1, size({r})), {init}, {step}).out".replace("element_at(r,", f"element_at({r},"))


def pacf_rows(arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial autocorrelations at lags 1..K from ``acf_arrays``, with band 1.96 / sqrt(n)."""
    with_r = arrays.select(*keys, "n", F.slice("acf", 2, F.size("acf") - 1).alias("r"))
    solved = with_r.select(*keys, "n", pacf_expr("r").alias("pacf"))
    return solved.select(*keys, "n", F.posexplode("pacf").alias("_i", "pacf")).select(
        *keys, (F.col("_i") + 1).cast("int").alias("lag"), "pacf", (1.96 / F.sqrt(F.col("n"))).alias("band")
    )


def correlation_pairs(df: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair (a before b), each over its own complete rows."""
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs.append(F.expr(f"regr_count(CAST(`{b}` AS DOUBLE), CAST(`{a}` AS DOUBLE)) AS _n{i}"))
        aggs.append(F.expr(f"{pearson_sql(a, b)} AS _r{i}"))
    wide = df.groupBy(*keys).agg(*aggs)
    items = ", ".join(f"named_struct('var_a', '{a}', 'var_b', '{b}', 'n', _n{i}, 'r', _r{i})" for i, (a, b) in enumerate(pairs))
    return wide.select(*keys, F.expr(f"explode(array({items})) AS p")).select(*keys, "p.*")
