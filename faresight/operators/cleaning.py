"""Null profiling, imputation and flag encoding of the customer feature table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.operators.distributed import exact_quantiles

log = logging.getLogger(__name__)


def missing(field: T.StructField):
    """NULL, or NaN for floating columns."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Percent of missing values (NULL, or NaN for floating columns) per column.

    One aggregation pass counts every column at once; the one-row result is
    unpivoted to ``(column_name, null_percent, flagged)``.  ``flagged`` marks
    columns strictly above ``threshold``.  Empty strings are values.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(f.name).alias("column_name"),
                 F.col(f"_m{i}").alias("missing"))
        for i, f in enumerate(fields)])).alias("kv"), "_rows")
    pct = F.try_divide(F.col("kv.missing") * F.lit(100.0), F.col("_rows"))
    return stacked.select(
        F.col("kv.ordinal").alias("ordinal"),
        F.col("kv.column_name").alias("column_name"),
        pct.alias("null_percent"),
        F.coalesce(pct > F.lit(threshold), F.lit(False)).alias("flagged"),
    ).orderBy("ordinal").drop("ordinal")


def sparse_columns(df: DataFrame, threshold: float = 5.0) -> list[str]:
    """Names of the columns with more than ``threshold`` percent missing."""
    return [r["column_name"] for r in null_profile(df, threshold).collect() if r["flagged"]]


@dataclass(frozen=True)
class Imputation:
    """The imputed table and what was filled in which column."""

    frame: DataFrame
    filled: Mapping[str, object]


def impute_missing(df: DataFrame, columns: Sequence[str]) -> Imputation:
    """Fills NULLs of the given columns: exact median for numbers, ``Unknown`` for text.

    Integer columns that get a median are widened to double, since a median of
    an even count can fall between two integers.  Other types are left alone.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if isinstance(types[c], T.NumericType)]
    text = [c for c in columns if isinstance(types[c], T.StringType)]
    medians = exact_quantiles(df, numeric, [0.5]) if numeric else {}
    filled: dict[str, object] = {}
    out = df
    for c in numeric:
        value = medians[c][0]
        filled[c] = value
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(value).cast("double")))
    for c in text:
        filled[c] = "Unknown"
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("Unknown")))
    log.warning("imputed columns: %s",
                ", ".join(f"{c} with {v!r}" for c, v in filled.items()) or "none")
    return Imputation(out, filled)


# Encoded flags: column -> the value that encodes as 1; anything else (NULL too) is 0.
FLAG_POSITIVES: Mapping[str, object] = {
    "gender": "F",
    "home_country": "canada",
    "married": True,
    "has_children": True,
}


def encode_flags(df: DataFrame, positives: Mapping[str, object] = FLAG_POSITIVES) -> DataFrame:
    """Replaces each listed column with 1 where it equals its positive value, else 0."""
    out = df
    for c, v in positives.items():
        if c in df.columns:
            out = out.withColumn(c, F.col(c).eqNullSafe(F.lit(v)).cast("int"))
    return out


def numeric_features(df: DataFrame, exclude: Sequence[str] = ("user_id",)) -> list[str]:
    """The numeric columns of ``df`` in schema order, less ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def require_complete(df: DataFrame, columns: Sequence[str]) -> None:
    """Raises ``ValueError`` naming every listed column that holds a NULL or NaN."""
    types = {f.name: f for f in df.schema.fields}
    row = df.agg(*[F.count_if(missing(types[c])).alias(c) for c in columns]).first()
    bad = [c for c in columns if row[c]]
    if bad:
        raise ValueError(f"model features contain missing values: {', '.join(bad)}")


def require_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keeps rows where every listed column is non-NULL."""
    cond = None
    for c in columns:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df if cond is None else df.filter(cond)


def shape_columns(df: DataFrame, keep: Sequence[str] | None = None,
                  rename: Mapping[str, str] | None = None,
                  drop: Sequence[str] = ()) -> DataFrame:
    """Projects ``keep`` (all columns when None), renames, and drops listed columns if present."""
    out = df.select(*keep) if keep is not None else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    present = [c for c in drop if c in out.columns]
    return out.drop(*present) if present else out


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replaces NULL with a default per column, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c]))
                           for c, v in defaults.items()})
