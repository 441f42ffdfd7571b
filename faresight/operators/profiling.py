"""Profiles of a keyed table: histograms, box-plot statistics, group means, crosstabs.

Each statistic that feeds later steps (min, max, quartiles) is computed by one
aggregation and handed on as a literal; rows are never collected.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.operators.distributed import exact_quantiles


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width counts of ``column`` from its minimum to its maximum.

    Bin ``b`` covers ``[lo + b*w, lo + (b+1)*w)``; the last bin also holds the
    maximum.  A constant column spans value +/- 0.5.  NULL and NaN are dropped;
    every bin appears, empty ones with 0.  Output: ``bin, lower, upper, users``.
    """
    spark = df.sparkSession
    v = F.col(column).cast("double")
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        lo, hi = -0.5, 0.5
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def edge(b):
        return F.lit(lo) + b.cast("double") * F.lit(width)

    guess = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    # Move a value to the bin whose edges actually hold it (rounding in the division).
    fixed = (F.when((guess > 0) & (F.col("v") < edge(guess)), guess - 1)
             .when((guess < bins - 1) & (F.col("v") >= edge(guess + 1)), guess + 1)
             .otherwise(guess))
    counted = values.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("users"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = (frame.join(F.broadcast(counted), "bin", "left")
           .select("bin",
                   edge(F.col("bin")).alias("lower"),
                   F.when(F.col("bin") == bins - 1, F.lit(hi))
                    .otherwise(edge(F.col("bin") + 1)).alias("upper"),
                   F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users")))
    return out


BOX_COLUMNS = ("q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def _whiskers(values: DataFrame, q1: float, q3: float) -> tuple[float, float, int]:
    iqr = q3 - q1
    low_fence, high_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col("v")
    row = values.agg(
        F.min(F.when(v >= F.lit(low_fence), v)).alias("lw"),
        F.max(F.when(v <= F.lit(high_fence), v)).alias("uw"),
    ).first()
    lw, uw = row["lw"], row["uw"]
    out = values.filter((v < F.lit(lw)) | (v > F.lit(uw))).count()
    return lw, uw, out


def _box_frame(df: DataFrame, q1, med, q3, lw, uw, outliers) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.LongType() if c == "outliers" else T.DoubleType())
                           for c in BOX_COLUMNS])
    iqr = None if q1 is None else q3 - q1
    return df.sparkSession.createDataFrame([(q1, med, q3, iqr, lw, uw, outliers)], schema)


def _values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))


def box_stats(df: DataFrame, column: str) -> DataFrame:
    """Box-plot statistics from exact, linearly interpolated quartiles.

    Whiskers sit at the furthest values within 1.5 IQR of the box; ``outliers``
    counts values beyond them.  One row.
    """
    values = _values(df, column)
    q = exact_quantiles(values, ["v"], [0.25, 0.5, 0.75])["v"]
    if q[0] is None:
        return _box_frame(df, None, None, None, None, None, 0)
    lw, uw, out = _whiskers(values, q[0], q[2])
    return _box_frame(df, q[0], q[1], q[2], lw, uw, out)


def approx_box_stats(df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics from ``percentile_approx`` quartiles, for very large inputs.

    Each quartile is an actual value whose rank is within ``n / accuracy`` of
    the exact rank; whiskers and the outlier count are then exact.
    """
    values = _values(df, column)
    row = values.agg(F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q")).first()
    if row["q"] is None:
        return _box_frame(df, None, None, None, None, None, 0)
    q1, med, q3 = (float(x) for x in row["q"])
    lw, uw, out = _whiskers(values, q1, q3)
    return _box_frame(df, q1, med, q3, lw, uw, out)


def outlier_rows(df: DataFrame, column: str, lower: float, upper: float,
                 key: str = "user_id") -> DataFrame:
    """Rows whose ``column`` lies below ``lower`` or above ``upper``, with the side."""
    v = F.col(column)
    return (df.filter((v < F.lit(lower)) | (v > F.lit(upper)))
            .select(key, column,
                    F.when(v < F.lit(lower), F.lit("low")).otherwise(F.lit("high")).alias("side")))


def group_means(df: DataFrame, key: str, columns: Sequence[str],
                count_name: str | None = "users") -> DataFrame:
    """Plain (unrounded) mean of each column per ``key`` value, NULLs skipped."""
    aggs = [F.avg(F.col(c).cast("double")).alias(c) for c in columns]
    if count_name:
        aggs = [F.count(F.lit(1)).alias(count_name)] + aggs
    return df.groupBy(key).agg(*aggs)


def rounded_means(df: DataFrame, key: str, columns: Sequence[str], places: int = 2) -> DataFrame:
    """Means per ``key`` rounded half to even at ``places`` decimals (``rint(x*100)/100``)."""
    scale = float(10 ** places)
    return df.groupBy(key).agg(*[
        (F.rint(F.avg(F.col(c).cast("double")) * F.lit(scale)) / F.lit(scale)).alias(c)
        for c in columns])


def crosstab(df: DataFrame, row: str, column: str, values: Sequence | None = None,
             name: str = "users") -> DataFrame:
    """Long contingency table ``(row, column, users)`` with 0 for empty cells.

    Counts are pivoted on ``column`` (its values given, or found by Spark within
    its pivot-size limit), empty cells become 0, and the table is unpivoted
    back.  Only combinations of a ``row`` value and a ``column`` value that each
    occur are returned.
    """
    counts = df.groupBy(row, column).agg(F.count(F.lit(1)).alias(name))
    grouped = counts.groupBy(row)
    wide = (grouped.pivot(column, list(values)) if values is not None
            else grouped.pivot(column)).agg(F.first(name))
    cells = [c for c in wide.columns if c != row]
    if not cells:
        return counts
    seen = wide.agg(*[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(cells)]).first()
    keep = [c for i, c in enumerate(cells) if seen[f"_c{i}"] > 0]
    if not keep:
        return counts
    wide = wide.na.fill(0, subset=keep)
    long = wide.unpivot(row, [F.col(f"`{c}`") for c in keep], column, name)
    ctype = dict(df.dtypes)[column]
    return long.select(row, F.col(column).cast(ctype).alias(column),
                       F.col(name).cast("long").alias(name))


def crosstab_multi(df: DataFrame, row: str, columns: Sequence[str],
                   name: str = "users") -> DataFrame:
    """Counts per occurring combination of ``row`` and several columns."""
    return df.groupBy(row, *columns).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, column: str, name: str = "users") -> DataFrame:
    """Rows per distinct value of ``column``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
