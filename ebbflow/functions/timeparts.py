"""Time column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts, seconds: int = 300) -> Column:
    """Start of the tumbling window of ``seconds`` holding ``ts`` (windows start at the epoch)."""
    micros = F.unix_micros(_c(ts))
    step = F.lit(seconds * 1_000_000).cast("long")
    return F.timestamp_micros(micros - F.pmod(micros, step))


def to_local(ts, zone: str) -> Column:
    """UTC timestamp to the clock time of a named zone, as a timestamp without zone."""
    return F.from_utc_timestamp(_c(ts), zone).cast("timestamp_ntz")


def shift_hours(ts, hours: int) -> Column:
    """Clock time at a fixed offset from UTC, as a timestamp without zone."""
    return (_c(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))).cast("timestamp_ntz")


def round_time(ts, unit: str) -> Column:
    """Nearest whole ``hour`` or ``minute``; exact halves go to the even multiple."""
    step = {"hour": 3_600_000_000, "minute": 60_000_000}[unit]
    units = F.rint(F.unix_micros(_c(ts)).cast("double") / F.lit(float(step)))
    return F.timestamp_micros((units * F.lit(float(step))).cast("long"))


def weekday0(d) -> Column:
    """Day of week with Monday 0 .. Sunday 6."""
    return F.weekday(_c(d))


def slot(local) -> Column:
    """Five-minute slot of the day as a double: ``hour*12 + minute/5``."""
    local = _c(local)
    return F.hour(local) * 12 + F.minute(local) / F.lit(5.0)


def parse_timestamp(c, truncate: str | None = None) -> Column:
    """Text to a timestamp, null when it does not parse; optionally truncated (``minute``, ``hour``)."""
    c = F.col(c) if isinstance(c, str) else c
    ts = F.try_to_timestamp(c)
    return F.date_trunc(truncate, ts) if truncate else ts
