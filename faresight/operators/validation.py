"""Declared rules for source tables, the rows that break them, and a quarantine for these rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators.distributed import cut_lineage


@dataclass(frozen=True)
class Rule:
    """``broken`` is an SQL condition over the rows of ``table``; NULL breaks no rule.

    With ``column`` and ``target``, a row for which the condition holds must
    also name a key of the other table that isn't there.  A NULL names nothing.
    """

    table: str
    name: str
    broken: str
    column: str | None = None
    target: str | None = None


def broken_rules(tables: Mapping[str, DataFrame], keys: Mapping[str, str], rules: Sequence[Rule]) -> DataFrame:
    """``(table_name, row_key, rule)`` for every row of ``tables`` and rule it breaks.

    ``keys`` names each table's key.  Rows that appear several times count once.
    Only the distinct keys that a rule refers to are looked up in the other
    table, so a key that most rows share is looked up once.
    """
    parts = []
    for rule in rules:
        key = F.col(keys[rule.table]).cast("string").alias("row_key")
        rows = tables[rule.table].filter(F.expr(rule.broken))
        if rule.target:
            named = rows.filter(F.col(rule.column).isNotNull()).select(key, F.col(rule.column).alias("named"))
            there = tables[rule.target].select(F.col(keys[rule.target]).alias("named"))
            rows = named.join(named.select("named").distinct().join(there, "named", "left_anti"), "named", "left_semi")
            key = F.col("row_key")
        parts.append(rows.select(F.lit(rule.table).alias("table_name"), key, F.lit(rule.name).alias("rule")))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return cut_lineage(found.distinct())


def quarantine(tables: Mapping[str, DataFrame], keys: Mapping[str, str], broken: DataFrame, path: str) -> None:
    """Writes the rows in ``broken`` with all their columns and ``broken_rules``, a Parquet folder per table."""
    per_row = broken.groupBy("table_name", "row_key").agg(F.array_sort(F.collect_set("rule")).alias("broken_rules"))
    for name in [r[0] for r in broken.select("table_name").distinct().collect()]:
        own = per_row.filter(F.col("table_name") == name).select("row_key", "broken_rules")
        rows = tables[name].distinct()
        (rows.join(own, rows[keys[name]].cast("string") == own["row_key"]).drop("row_key")
         .write.parquet(f"{path}/{name}"))
