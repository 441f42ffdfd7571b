"""Scalar column functions.

All of them are built from Spark's native expressions, so they stay inside
whole-stage codegen; none is a Python UDF.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(text: str) -> Column:
    """A zone-free timestamp literal, comparable with ``timestamp_ntz`` columns."""
    return F.to_timestamp_ntz(F.lit(text))


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, microseconds kept as the fraction; negative if it ends first."""
    return (_micros_between(start, end) / F.lit(float(_MICROS_PER_SECOND))).cast("double")


def lead_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, truncated toward zero (-20 h gives 0)."""
    micros = _micros_between(start, end)
    whole = F.floor(F.abs(micros) / F.lit(_MICROS_PER_DAY))
    return F.when(micros < 0, -whole).otherwise(whole).cast("long")


def stay_nights(check_in: Column | str, check_out: Column | str) -> Column:
    """Whole 24-hour periods from check-in to check-out, rounded down (-4 h gives -1)."""
    micros = _micros_between(check_in, check_out)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("long")


def age_years(birthdate: Column | str, as_of: Column | str) -> Column:
    """Completed years from ``birthdate`` to ``as_of``.

    A birthday counts once its month and day are reached, so a 29 February birth
    turns a year older on 1 March in non-leap years.  ``as_of`` is a date or a
    ``yyyy-MM-dd`` string.
    """
    born = _col(birthdate)
    on = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return (F.year(on) - F.year(born) - before_birthday.cast("int")).cast("double")


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                 lon2: Column | str, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    The ``asin`` argument is clamped to 1 against rounding; a NULL coordinate
    gives NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_km) * F.asin(clamped)


def safe_name(text: Column | str) -> Column:
    """File-safe folder name: each space becomes ``_`` and each ``%`` becomes ``percent``."""
    return F.replace(F.replace(_col(text), F.lit(" "), F.lit("_")), F.lit("%"), F.lit("percent"))


def spend_per_session(spend: Column | str, sessions: Column | str) -> Column:
    """Hotel spend divided by sessions plus one: the simple value score."""
    return (_col(spend) / (_col(sessions) + F.lit(1))).cast("double")


def cluster_name(cluster_id: Column | str, names: Mapping[int, str]) -> Column:
    """Looks a cluster id up in a small fixed id -> name map; unknown ids give NULL."""
    pairs = []
    for key in sorted(names):
        pairs += [F.lit(int(key)), F.lit(names[key])]
    return F.try_element_at(F.create_map(*pairs), _col(cluster_id).cast("int"))
