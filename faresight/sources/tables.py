"""Typed scans of the booking tables.

Every table is read with a declared schema, never an inferred one, so a file whose
columns drift fails at the scan instead of producing silently different results.
Timestamps carry no zone (``timestamp_ntz``).  The readers are lazy: nothing is
read until a job runs, and Catalyst pushes filters and column pruning into the
Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_D = T.DoubleType()
_DT = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("user_id", _L),
        ("birthdate", _DT),
        ("gender", _S),
        ("married", _B),
        ("has_children", _B),
        ("home_country", _S),
        ("home_city", _S),
        ("home_airport", _S),
        ("home_airport_lat", _D),
        ("home_airport_lon", _D),
        ("sign_up_date", _DT),
    ),
    "sessions": _schema(
        ("session_id", _S),
        ("user_id", _L),
        ("trip_id", _S),
        ("session_start", _TS),
        ("session_end", _TS),
        ("flight_discount", _B),
        ("hotel_discount", _B),
        ("flight_discount_amount", _D),
        ("hotel_discount_amount", _D),
        ("flight_booked", _B),
        ("hotel_booked", _B),
        ("page_clicks", _I),
        ("cancellation", _B),
    ),
    "flights": _schema(
        ("trip_id", _S),
        ("origin_airport", _S),
        ("destination", _S),
        ("destination_airport", _S),
        ("seats", _I),
        ("return_flight_booked", _B),
        ("departure_time", _TS),
        ("return_time", _TS),
        ("checked_bags", _I),
        ("trip_airline", _S),
        ("destination_airport_lat", _D),
        ("destination_airport_lon", _D),
        ("base_fare_usd", _D),
    ),
    "hotels": _schema(
        ("trip_id", _S),
        ("hotel_name", _S),
        ("nights", _I),
        ("rooms", _I),
        ("check_in_time", _TS),
        ("check_out_time", _TS),
        ("hotel_per_room_usd", _D),
    ),
    "personas": _schema(
        ("cluster_id", _I),
        ("cluster_name", _S),
        ("main_offer", _S),
        ("backup_offer", _S),
    ),
}

TRAVEL_TABLES = ("users", "sessions", "flights", "hotels")


class SourceTableError(RuntimeError):
    """A source table is missing, unreadable or does not match its schema."""


def _table_path(source: str | Mapping[str, str], name: str) -> str:
    if isinstance(source, Mapping):
        if name not in source:
            raise SourceTableError(f"no location given for table {name!r}")
        return source[name]
    return os.path.join(source, f"{name}.parquet")


# Tables whose schema was already checked in this process, with the file time seen.
_CHECKED: dict[tuple[str, str, str], float] = {}


def _stamp(path: str) -> float:
    try:
        return os.stat(path).st_mtime
    except OSError:
        return -1.0


def read_table(spark: SparkSession, source: str | Mapping[str, str], name: str,
               fmt: str = "parquet") -> DataFrame:
    """Reads one table with its declared schema.

    ``source`` is a folder holding ``<name>.parquet`` or a mapping from table name
    to location.  A missing or unreadable table raises ``SourceTableError`` naming
    the table; so does a file whose column types differ from the declaration.
    """
    if name not in TABLE_SCHEMAS:
        raise SourceTableError(f"unknown table {name!r}")
    path = _table_path(source, name)
    schema = TABLE_SCHEMAS[name]
    stamp = _stamp(path)
    try:
        df = spark.read.format(fmt).schema(schema).load(path)
        if stamp >= 0 and _CHECKED.get((path, name, fmt)) == stamp:
            return df
        found = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    except AnalysisException as exc:
        raise SourceTableError(f"cannot read table {name!r} at {path}: {exc}") from exc
    missing = [f.name for f in schema.fields if f.name not in found]
    wrong = [f"{f.name} ({found[f.name].simpleString()} != {f.dataType.simpleString()})"
             for f in schema.fields
             if f.name in found and found[f.name] != f.dataType]
    if missing or wrong:
        raise SourceTableError(
            f"table {name!r} at {path} does not match its schema: "
            f"missing {missing}, mistyped {wrong}")
    _CHECKED[(path, name, fmt)] = stamp
    return df


@dataclass(frozen=True)
class TravelTables:
    """The four booking tables, plus the optional persona lookup."""

    users: DataFrame
    sessions: DataFrame
    flights: DataFrame
    hotels: DataFrame
    personas: DataFrame | None = None


class SourceTables:
    """The booking tables of one source, as ``TravelTables``, each opened when it is first used.

    Where the source maps names to paths, the tables it names are opened at
    once, so a wrong path shows before any work starts.
    """

    def __init__(self, spark: SparkSession, source: str | Mapping[str, str], with_personas: bool):
        self._spark, self._source = spark, source
        if not with_personas:
            self.personas = None
        if not isinstance(source, str):
            for name in TRAVEL_TABLES:
                if name in source:
                    getattr(self, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        table = read_table(self._spark, self._source, name)
        setattr(self, name, table)
        return table


def load_tables(spark: SparkSession, source: str | Mapping[str, str],
                with_personas: bool = False) -> SourceTables:
    """The booking tables from a folder of Parquet files (or a name -> path map)."""
    return SourceTables(spark, source, with_personas)


def load_tables_jdbc(spark: SparkSession, url: str, properties: Mapping[str, str],
                     partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
                     with_personas: bool = False) -> TravelTables:
    """Reads the booking tables from a relational database over JDBC.

    ``partitioning`` maps a table name to ``(column, lower, upper, partitions)`` so
    large tables are read by many tasks in parallel ranges of a numeric column
    (``user_id`` suits users and sessions).  Columns are cast to the declared
    types, so numeric columns of any precision arrive as doubles.
    """
    partitioning = dict(partitioning or {})
    names = TRAVEL_TABLES + (("personas",) if with_personas else ())
    tables = {}
    for name in names:
        reader = spark.read.options(**dict(properties))
        if name in partitioning:
            column, lower, upper, parts = partitioning[name]
            df = reader.jdbc(url, name, column=column, lowerBound=lower,
                             upperBound=upper, numPartitions=parts)
        else:
            df = reader.jdbc(url, name)
        schema = TABLE_SCHEMAS[name]
        tables[name] = df.select([df[f.name].cast(f.dataType).alias(f.name)
                                  for f in schema.fields])
    return TravelTables(**tables)


def register_views(tables: TravelTables) -> None:
    """Registers each table as a temporary view under its own name."""
    for name in ("users", "sessions", "flights", "hotels", "personas"):
        df = getattr(tables, name)
        if df is not None:
            df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text_or_path: str, tables: TravelTables | None = None,
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Runs a Spark SQL query, given as text or as a path to a ``.sql`` file.

    When ``tables`` is given they are first registered as views under their names.
    ``args`` are bound as named parameters (``:cutoff``), never pasted into the text.
    """
    text = text_or_path
    if text_or_path.strip().endswith(".sql") and "\n" not in text_or_path.strip():
        if not os.path.exists(text_or_path):
            raise FileNotFoundError(f"query file not found: {text_or_path}")
        with open(text_or_path, encoding="utf-8") as handle:
            text = handle.read()
    if tables is not None:
        register_views(tables)
    return spark.sql(text, args=dict(args) if args else None)
