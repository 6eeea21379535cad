"""Reporting periods and time conversions as Spark column expressions.

A reporting period is a local calendar span in the fleet's time zone: first
day 00:00:00 to last day 23:59:59 (the last 999 ms of the day lie outside,
as the trips endpoint expects).  Bounds are instants (``timestamp``); load
keys are local wall times (``timestamp_ntz``).

Every expression here is independent of ``spark.sql.session.timeZone``: wall
times are derived from epoch micros, and instants are built from local fields
with an explicit zone.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from convoy.settings import FIXED_CUTOFF_OFFSET_HOURS, LOCAL_TZ

# Text form of period bounds used by the scores API: UTC (or local wall time)
# with milliseconds and a literal Z.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _epoch_ntz() -> Column:
    # A text literal: casting text to timestamp_ntz involves no zone.
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall(ts: Column) -> Column:
    """Instant -> its UTC wall-clock time as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def utc_wall_from_millis(ms: Column) -> Column:
    """Epoch milliseconds -> UTC wall-clock time as ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", ms, _epoch_ntz())


def local_wall(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Instant -> local wall-clock time in ``tz`` as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall(ts))


def local_wall_from_millis(ms: Column, tz: str = LOCAL_TZ) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_from_millis(ms))


def local_date_from_millis(ms: Column, tz: str = LOCAL_TZ) -> Column:
    return F.to_date(local_wall_from_millis(ms, tz))


def after_last_second(ms: Column, tz: str = LOCAL_TZ) -> Column:
    """Whether epoch milliseconds lie in the last 999 ms of a local day, after a period's last second."""
    wall = local_wall_from_millis(ms, tz)
    return (F.hour(wall) == 23) & (F.minute(wall) == 59) & (F.second(wall) == 59) & (F.pmod(ms, F.lit(1000)) > 0)


def week_monday(day: Column) -> Column:
    """Monday of the Monday-to-Sunday week holding ``day`` (a date)."""
    return F.date_sub(day, F.weekday(day))


def local_instant(year: Column, month: Column, day: Column, hour: int, minute: int, second: int,
                  tz: str = LOCAL_TZ) -> Column:
    """Instant of a local wall time; NULL for an impossible date or a NULL field."""
    return F.try_make_timestamp(year, month, day, F.lit(hour), F.lit(minute), F.lit(second),
                                F.lit(tz))


def day_start(day: Column, tz: str = LOCAL_TZ) -> Column:
    """Instant of local 00:00:00 on ``day``."""
    return local_instant(F.year(day), F.month(day), F.dayofmonth(day), 0, 0, 0, tz)


def day_last_second(day: Column, tz: str = LOCAL_TZ) -> Column:
    """Instant of local 23:59:59 on ``day``."""
    return local_instant(F.year(day), F.month(day), F.dayofmonth(day), 23, 59, 59, tz)


def iso_utc(ts: Column) -> Column:
    """Instant rendered in UTC as ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    return F.date_format(utc_wall(ts), ISO_PATTERN)


def iso_local(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Instant rendered as local wall time, still with a literal ``Z``."""
    return F.date_format(local_wall(ts, tz), ISO_PATTERN)


def local_cutoff(end_ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Load key of a period: its last local second as ``timestamp_ntz``."""
    return local_wall(end_ts, tz)


def fixed_cutoff(end_ts: Column) -> Column:
    """Load key as older loads stored it: UTC end minus a fixed six hours."""
    return F.timestamp_add("HOUR", F.lit(-FIXED_CUTOFF_OFFSET_HOURS), utc_wall(end_ts))


def previous_week_start_day(as_of: Column, tz: str = LOCAL_TZ) -> Column:
    """Monday of the last complete local week before the instant ``as_of``."""
    today = F.to_date(local_wall(as_of, tz))
    return F.date_sub(week_monday(today), 7)


def previous_week_bounds(as_of: Column, tz: str = LOCAL_TZ) -> tuple[Column, Column]:
    monday = previous_week_start_day(as_of, tz)
    return day_start(monday, tz), day_last_second(F.date_add(monday, 6), tz)


def range_bounds(dia_i: Column, mes_i: Column, ano_i: Column, dia_f: Column, mes_f: Column,
                 ano_f: Column, tz: str = LOCAL_TZ) -> tuple[Column, Column]:
    """Bounds of an inclusive local date range given day first; NULL if impossible."""
    return (local_instant(ano_i, mes_i, dia_i, 0, 0, 0, tz),
            local_instant(ano_f, mes_f, dia_f, 23, 59, 59, tz))


def parse_instant(text: str) -> Column:
    """Literal instant from ISO text with an explicit zone (``...Z`` or ``+hh:mm``)."""
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        raise ValueError(f"instant {text!r} needs an explicit zone")
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


@dataclass(frozen=True)
class Period:
    """One reporting period: an inclusive span of local days in ``tz``.

    Its bounds are exposed as Spark literal expressions, which Catalyst folds
    into constants, so a filter on them costs nothing per row.
    """

    first_day: dt.date
    last_day: dt.date
    tz: str = LOCAL_TZ

    def __post_init__(self):
        if self.first_day > self.last_day:
            raise ValueError(f"reversed period: {self.first_day} after {self.last_day}")

    @staticmethod
    def from_days(dia_i: int, mes_i: int, ano_i: int, dia_f: int, mes_f: int, ano_f: int,
                  tz: str = LOCAL_TZ) -> "Period":
        """A range given day first; an impossible date raises ``ValueError``."""
        return Period(dt.date(ano_i, mes_i, dia_i), dt.date(ano_f, mes_f, dia_f), tz)

    @staticmethod
    def last_week(as_of: str | dt.datetime, tz: str = LOCAL_TZ) -> "Period":
        """The last complete local Monday-to-Sunday week before ``as_of``."""
        if isinstance(as_of, str):
            as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
        if as_of.tzinfo is None:
            raise ValueError("as_of needs an explicit zone")
        today = as_of.astimezone(zoneinfo.ZoneInfo(tz)).date()
        monday = today - dt.timedelta(days=today.weekday() + 7)
        return Period(monday, monday + dt.timedelta(days=6), tz)

    def _day(self, day: dt.date) -> Column:
        return F.lit(day)

    @property
    def start_ts(self) -> Column:
        return day_start(self._day(self.first_day), self.tz)

    @property
    def end_ts(self) -> Column:
        return day_last_second(self._day(self.last_day), self.tz)

    @property
    def start_ms(self) -> Column:
        return F.unix_millis(self.start_ts)

    @property
    def end_ms(self) -> Column:
        return F.unix_millis(self.end_ts)

    def outer_ms(self) -> tuple[int, int]:
        """Epoch milliseconds a day before the period and a day after it, as plain numbers for scan filters.

        The spare days cover any difference between the time zone tables of Python and Spark.
        """
        zone, day = zoneinfo.ZoneInfo(self.tz), dt.timedelta(days=1)
        return tuple(int(dt.datetime.combine(d, dt.time(), zone).timestamp()) * 1000 for d in (self.first_day - day, self.last_day + 2 * day))

    @property
    def start_iso(self) -> Column:
        return iso_utc(self.start_ts)

    @property
    def end_iso(self) -> Column:
        return iso_utc(self.end_ts)

    @property
    def fecha_corte(self) -> Column:
        return local_cutoff(self.end_ts, self.tz)

    @property
    def fecha_corte_fixed(self) -> Column:
        return fixed_cutoff(self.end_ts)
