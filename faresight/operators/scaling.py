"""Column scaling and the weighted value score.

Each scaler computes its statistics in one aggregation over all rows and
applies them as literals in a projection, so scaling a billion rows is one scan
for the statistics and one fused codegen stage for the output.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators.cleaning import missing


@dataclass(frozen=True)
class Scaling:
    """Means and population deviations of some columns; a constant column's deviation is 0."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def apply(self, df: DataFrame, key: str = "user_id") -> DataFrame:
        """The key and ``(x - mean) / deviation`` of each column as doubles; a constant column gives 0."""
        return df.select(key, *[
            ((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c) if sd else F.lit(0.0).alias(c)
            for c, mean, sd in zip(self.columns, self.means, self.deviations)])


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> Scaling:
    """The columns' statistics; a NULL or NaN raises ``ValueError`` naming its column."""
    fields = {f.name: f for f in df.schema.fields}
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                     for i, c in enumerate(columns)],
                   *[(F.min(c) == F.max(c)).alias(f"c{i}") for i, c in enumerate(columns)],
                   *[F.count_if(missing(fields[c])).alias(f"n{i}")
                     for i, c in enumerate(columns)]).first()
    bad = [c for i, c in enumerate(columns) if stats[f"n{i}"]]
    if bad:
        raise ValueError(f"model features contain missing values: {', '.join(bad)}")
    # Merged partitions can leave a constant column a tiny deviation, so its range decides.
    deviations = [0.0 if stats[f"c{i}"] else stats[f"s{i}"] or 0.0 for i in range(len(columns))]
    return Scaling(tuple(columns), tuple(stats[f"m{i}"] or 0.0 for i in range(len(columns))), tuple(deviations))


def standardize(df: DataFrame, columns: Sequence[str], key: str = "user_id") -> DataFrame:
    """``(x - mean) / sd`` with the population deviation; a constant column gives 0.

    A NULL or NaN feature value raises ``ValueError`` naming the column.
    Output: the key followed by the standardised columns, as doubles.
    """
    return fit_scaling(df, columns).apply(df, key)


def min_max_scale(df: DataFrame, columns: Sequence[str], key: str = "user_id") -> DataFrame:
    """``(x - min) / (max - min)`` over all rows; a constant column gives 0; NULL stays NULL."""
    stats = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                   *[F.max(F.col(c).cast("double")).alias(f"hi{i}")
                     for i, c in enumerate(columns)]).first()
    out = [F.col(key)]
    for i, c in enumerate(columns):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        x = F.col(c).cast("double")
        if lo is None or hi == lo:
            out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(*out)


def value_score(scaled: DataFrame, weights: Sequence[tuple[str, float]],
                key: str = "user_id", name: str = "value_score") -> DataFrame:
    """``100 x`` the weighted sum of already scaled columns; NULL if any term is NULL."""
    total = None
    for c, w in weights:
        term = F.col(c) * F.lit(float(w))
        total = term if total is None else total + term
    return scaled.select(key, (total * F.lit(100.0)).alias(name))
