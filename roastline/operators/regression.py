"""One-feature least squares, residual diagnostics and forecasts as Spark aggregations.

A fit is one aggregation with the ``regr_*`` moments, optionally grouped, so
one job can fit a line per channel or per origin.  Every statistic comes from
numerically stable running moments merged across tasks; nothing is collected
to the driver.

Rules of a fit over the pairs with both values present (``n`` of them):

* ``slope = Sxy / Sxx`` and ``intercept = mean(y) - slope * mean(x)``;
* when all x are equal, ``slope = 0`` and ``intercept = mean(y)``;
* ``mse`` is the mean squared residual;
* ``r2 = 1 - SSres / SStot``; when all y are equal it is 1 for a perfect fit,
  else 0;
* with fewer than two pairs every statistic is null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def ols_moments(x: Column, y: Column, tag: str = "f") -> dict[str, Column]:
    """The moments of one fit by column name ``__<tag>_*``, as plain aggregate expressions."""
    pair = x.isNotNull() & y.isNotNull()
    exprs = [
        F.regr_count(y, x), F.regr_avgx(y, x), F.regr_avgy(y, x),
        F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x),
        F.min(F.when(pair, x)), F.max(F.when(pair, x)), F.min(F.when(pair, y)), F.max(F.when(pair, y)),
    ]
    return dict(zip(ols_work_columns(tag), exprs))


def ols_aggregates(x: Column, y: Column, tag: str = "f") -> list[Column]:
    """The moments of one fit for ``agg``."""
    return [e.alias(n) for n, e in ols_moments(x, y, tag).items()]


def ols_work_columns(tag: str = "f") -> list[str]:
    return [f"__{tag}_{m}" for m in ("n", "mx", "my", "sxx", "syy", "sxy", "xmin", "xmax", "ymin", "ymax")]


def ols_results(tag: str = "f", prefix: str = "") -> list[Column]:
    """``n, slope, intercept, mse, r2`` (with ``prefix``) from the moments of :func:`ols_aggregates`."""
    m = {k: F.col(c) for k, c in zip(("n", "mx", "my", "sxx", "syy", "sxy", "xmin", "xmax", "ymin", "ymax"), ols_work_columns(tag))}
    # All x (or all y) equal: decided exactly from the extremes, not from a rounded spread.
    m["xc"] = m["xmin"] == m["xmax"]
    m["yc"] = m["ymin"] == m["ymax"]
    enough = m["n"] >= 2
    slope = F.when(enough, F.when(m["xc"], F.lit(0.0)).otherwise(m["sxy"] / m["sxx"]))
    intercept = F.when(enough, m["my"] - slope * m["mx"])
    ss_res = F.when(m["yc"], F.lit(0.0)).when(m["xc"], m["syy"]).otherwise(
        F.greatest(m["syy"] - m["sxy"] * m["sxy"] / m["sxx"], F.lit(0.0))
    )
    mse = F.when(enough, ss_res / m["n"])
    r2 = F.when(enough, F.when(m["yc"], F.lit(1.0)).otherwise(F.lit(1.0) - ss_res / m["syy"]))
    return [
        m["n"].cast("bigint").alias(f"{prefix}n"),
        slope.alias(f"{prefix}slope"),
        intercept.alias(f"{prefix}intercept"),
        mse.alias(f"{prefix}mse"),
        r2.alias(f"{prefix}r2"),
    ]


def fit_ols(df: DataFrame, x: str, y: str, keys: list[str] | None = None) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group of ``keys`` (one row without keys)."""
    keys = keys or []
    stats = df.groupBy(*keys).agg(*ols_aggregates(F.col(x).cast("double"), F.col(y).cast("double")))
    return stats.select(*keys, *ols_results())


def predict_linear(slope: Column, intercept: Column, x: Column) -> Column:
    return intercept + slope * x


def expanding_fit(
    series: DataFrame, order: str, x: str, y: str, tag: str, prefix: str, keys: list[str] | None = None
) -> DataFrame:
    """Adds, on each row, the fit over all rows of its group up to and including it in ``order``.

    Only for short series (monthly rows per group): each group is one window partition.
    """
    upto = Window.partitionBy(*(keys or [])).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = ols_moments(F.col(x).cast("double"), F.col(y).cast("double"), tag)
    running = series.select("*", *[e.over(upto).alias(n) for n, e in moments.items()])
    return running.select("*", *ols_results(tag, prefix)).drop(*ols_work_columns(tag))


def residual_histogram(values: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width density histogram over min..max of the non-null values.

    Bin k covers ``[lo + (k-1)w, lo + kw)``; the last bin also holds the
    maximum.  When all values are equal the range is widened by 0.5 each way.
    Bounds come from a scalar subquery, so the values are not joined to them.
    """
    v = values.where(F.col(value).isNotNull()).select(F.col(value).alias("__v"))
    stats = v.agg(F.count("__v").alias("n"), F.min("__v").alias("lo"), F.max("__v").alias("hi"))
    n = stats.select("n").scalar()
    raw_lo = stats.select("lo").scalar()
    raw_hi = stats.select("hi").scalar()
    lo = F.when(raw_lo == raw_hi, raw_lo - 0.5).otherwise(raw_lo)
    hi = F.when(raw_lo == raw_hi, raw_hi + 0.5).otherwise(raw_hi)
    width = (hi - lo) / F.lit(float(bins))
    bin_of = F.least(F.floor((F.col("__v") - lo) / width).cast("int") + 1, F.lit(bins))
    counts = v.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).where(n > 0)
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_low"),
        (lo + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (n * width)).alias("density"),
    )


def residual_normal_fit(values: DataFrame, value: str) -> DataFrame:
    """Maximum-likelihood normal fit: mean and population standard deviation."""
    v = F.col(value)
    return values.agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mu"),
        F.stddev_pop(v).alias("sigma"),
    )


def residual_kde(values: DataFrame, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on a fixed grid, bandwidth ``s * n^(-1/5)``.

    Each value contributes to every grid point: values are expanded over the
    grid indices and summed per index with a partial aggregation, so the grid
    is generated per value instead of joined.  No rows when fewer than two
    values or no spread.
    """
    v = values.where(F.col(value).isNotNull()).select(F.col(value).alias("__v"))
    stats = v.agg(
        F.count("__v").alias("n"), F.stddev_samp("__v").alias("s"), F.min("__v").alias("lo"), F.max("__v").alias("hi")
    )
    n = stats.select("n").scalar()
    s = stats.select("s").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    start = lo - 3 * h
    step = (hi - lo + 6 * h) / F.lit(float(points - 1))
    usable = (n >= 2) & (s > 0)
    expanded = v.where(usable).select(
        "__v", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    )
    x = start + F.col("i") * step
    z = (x - F.col("__v")) / h
    kernel = F.exp(-(z * z) / 2) / F.lit(math.sqrt(2 * math.pi))
    return expanded.groupBy("i").agg(F.sum(kernel).alias("__k")).select(
        F.col("i").cast("int").alias("i"),
        (start + F.col("i") * step).alias("x"),
        (F.col("__k") / (n * h)).alias("density"),
    )
