"""Spans found in texts: how they are held, ordered and summed up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``start`` and ``end`` (exclusive) count code points; ``base`` spans come from fixed patterns.
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean,pattern:string>>"


def free_of(spans: list[tuple], start: int, end: int) -> bool:
    """Whether no span of ``spans`` overlaps the stretch."""
    return all(end <= s[1] or start >= s[2] for s in spans)


def in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by start, then in the order of ``kinds``."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"),
                                                  s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def written(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")
