"""Wall-clock time helpers for TIMESTAMP_NTZ columns.

Feed times are Moscow wall-clock without an offset. Everything here stays in NTZ
arithmetic, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import HOUR_KEY_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """Start of the hour holding ``ts``, as TIMESTAMP_NTZ."""
    t = _col(ts)
    return F.timestamp_add("HOUR", F.hour(t), F.to_date(t).cast("timestamp_ntz"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole wall-clock hours from the hour of ``start`` to the hour of ``end``."""
    s, e = _col(start), _col(end)
    return (F.datediff(F.to_date(e), F.to_date(s)).cast("bigint") * 24 + F.hour(e) - F.hour(s)).cast("bigint")


def hour_key(ts: Column | str) -> Column:
    """The ``yyyy-MM-ddTHH`` key of a timestamp's hour."""
    return F.date_format(_col(ts), HOUR_KEY_FORMAT)


def source_file(file_hour: Column | str) -> Column:
    """Feed file name of an hour: ``sales_<yyyy-MM-ddTHH>.csv``."""
    return F.concat(F.lit("sales_"), hour_key(file_hour), F.lit(".csv"))


def parse_hour_key(key: Column | str) -> Column:
    """TIMESTAMP_NTZ of an hour key ``yyyy-MM-ddTHH``."""
    return F.to_timestamp_ntz(_col(key), F.lit(HOUR_KEY_FORMAT))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Milliseconds from ``start`` to ``end`` (NTZ), as bigint."""
    return F.timestamp_diff("MILLISECOND", _col(start), _col(end)).cast("bigint")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive ``datetime``, read as wall-clock text.

    ``F.lit(datetime)`` would go through the Python process's and the session's time
    zones; the text form keeps the wall-clock value exactly.
    """
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ")))
