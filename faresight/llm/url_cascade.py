"""URL rules looked up in a cascade of Bloom filters, exact for every key the pages have.

A Bloom filter of the listed keys also lets some unlisted keys pass.  As all
keys that can ever be asked for are known (those of the pages themselves), the
second level holds exactly the unlisted keys that passed the first, the third
the listed keys that wrongly passed the second, and so on until no key passes
wrongly.  The level at which a key first fails tells whether it is listed.

Looking a key up is a column expression over a few small bit arrays: pages are
neither shuffled nor joined, and no Python runs.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from typing import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.storage import free_name, saved

HASHES = 7
BITS_PER_KEY = 10
#: Keys of one cascade at most; its first filter then has 32 MB.  Longer lists are split by a hash.
MOST_KEYS = 26_000_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end; A-Z as a-z."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class BloomLevel:
    """``bits`` are 64-bit words, the highest byte of each first."""

    bits: bytes
    number: int

    def passes(self, key: Column) -> Column:
        bits = F.lit(self.bits)

        def is_set(place: Column) -> Column:
            at = F.floor(place / 64) * 8 + 8 - F.floor(place % 64 / 8)
            byte = F.conv(F.hex(F.substring(bits, at.cast("int"), F.lit(1))), 16, 10)
            return F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1

        return F.forall(F.array(*_places(key, self.number, len(self.bits) * 8)), is_set)


def _places(key: Column, number: int, size: int) -> list[Column]:
    first = F.pmod(F.xxhash64(F.lit(number), key), F.lit(size))
    step = F.pmod(F.xxhash64(key, F.lit(number)), F.lit(size))
    return [(first + step * i) % size for i in range(HASHES)]


def bloom_level(keys: DataFrame, count: int, number: int) -> BloomLevel:
    """The filter of the ``count`` values of ``key``, packed by Spark and small enough for the driver."""
    words = math.ceil(count * BITS_PER_KEY / 64)
    places = keys.select(F.explode(F.array(*_places(F.col("key"), number, words * 64)))
                         .alias("place"))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    set_bits = places.select(F.floor(F.col("place") / 64).alias("word"), bit.alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    packed = (set_bits.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
              .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")))
    in_hex = F.array_join(F.transform("words", lambda x: F.lpad(F.hex(x["bits"]), 16, "0")), "")
    return BloomLevel(bytes(packed.select(F.unhex(in_hex)).first()[0]), number)


def cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Filter levels that tell exactly which values of ``universe.key`` are in ``listed.key``.

    Both have distinct keys.  Each level holds about a hundredth of the keys of
    the one two before it, so a few levels do.  No listed key in the universe:
    no levels.
    """
    encoded = saved(universe.join(listed, "key", "left_semi"), "listed")
    other = saved(universe.join(listed, "key", "left_anti"), "unlisted")
    levels: list[BloomLevel] = []
    while count := encoded.count():
        levels.append(bloom_level(encoded, count, len(levels)))
        encoded, other = saved(other.filter(levels[-1].passes(F.col("key"))), "passed"), encoded
    return levels


def cascades(listed: DataFrame, universe: DataFrame) -> Iterator[tuple[Callable[[Column], Column], list[BloomLevel]]]:
    """Cascades for parts of the keys: whether a key belongs to the part, and the part's levels.

    Only one is built at a time, so a list of any length needs no more room than one part.
    """
    parts = max(1, math.ceil(universe.join(listed, "key", "left_semi").count() / MOST_KEYS))
    for part in range(parts):
        def belongs(key: Column, part: int = part) -> Column:
            return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)) == part
        own = belongs(F.col("key"))
        if levels := cascade(listed.filter(own), universe.filter(own)):
            yield belongs, levels


def is_listed(levels: list[BloomLevel], key: Column) -> Column:
    """Whether a key of the universe is listed; a missing key is not."""
    result = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        result = F.when(level.passes(key), result).otherwise(F.lit(level.number % 2 == 1))
    return key.isNotNull() & result


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``rule`` (a host and a path that ends in ``/``, such as
    ``example.net/en/``) and ``verdict`` (``allow`` or ``block``).  A rule fits
    its host and all subdomains where the page's path starts with the rule's;
    the longest fitting rule decides, ``default`` if none fits.  A missing URL,
    or one without ``://``, has an empty host and path, which no rule fits.
    Columns of ``pages`` named like the new ones are replaced.
    """
    rules = saved(rules.select("rule", "verdict").distinct(), "rules")
    shapes = (rules.select((F.length(F.substring_index("rule", "/", 1))
                            - F.length(F.translate(F.substring_index("rule", "/", 1), ".", "")) + 1)
                           .alias("labels"),
                           (F.length("rule") - F.length(F.translate("rule", "/", ""))).alias("depth"))
              .distinct().collect())  # a few combinations, however many rules
    parts = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))

    def candidate(labels: int, depth: int) -> Column:
        start = F.concat(F.substring_index("path", "/", depth), F.lit("/"))
        return F.when(F.col("path").startswith(start),
                      F.concat(F.substring_index("host", ".", -labels), start))

    keys = [candidate(r["labels"], r["depth"]) for r in shapes]
    undecided = (parts.withColumn("rule", F.lit(None).cast("string"))
                 .withColumn("verdict", F.lit(default)))
    if not keys:
        return undecided
    k, b = free_name(parts, "keys"), free_name(parts, "best")
    universe = saved(parts.select(F.explode(F.array(*keys)).alias("key"))
                     .filter("key is not null").distinct(), "keys")

    parts = parts.withColumn(k, F.array(*keys)).withColumn(b, F.array().cast(
        "array<struct<length:int,rule:string,verdict:string>>"))
    looked_up = 0
    for verdict in ("allow", "block"):
        listed = rules.filter(F.col("verdict") == verdict).select(F.col("rule").alias("key"))
        for belongs, levels in cascades(listed, universe):
            if looked_up >= 2:  # long lists: their filters don't all fit into one plan
                parts, looked_up = saved(parts, "looked-up"), 0
            found = F.filter(F.col(k), lambda key: belongs(key) & is_listed(levels, key))
            parts = parts.withColumn(b, F.concat(b, F.transform(found, lambda key: F.struct(
                F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict")))))
            looked_up += 1
    best = F.array_max(b)
    return (parts.withColumn("rule", best["rule"])
            .withColumn("verdict", F.coalesce(best["verdict"], F.lit(default))).drop(b, k))
