"""Date keys and the clock of a load run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | None) -> Column:
    """A timestamp literal without zone.  Built from text, because a Python
    datetime literal is taken as a zoned instant and would shift with the
    session time zone when cast."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_key(c: Column) -> Column:
    """Integer yyyymmdd of a timestamp or date; NULL stays NULL.  Built from
    the calendar fields, so the session time zone plays no part."""
    d = c.cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


@dataclass(frozen=True)
class RunClock:
    """The times one load run works with, all wall clock without zone."""

    run_ts: dt.datetime
    close_ts: dt.datetime
    purge_cutoff: dt.datetime

    @property
    def run_day(self) -> dt.date:
        return self.run_ts.date()


def run_clock(run_ts: dt.datetime, gap_minutes: int = 1, retention_days: int = 365) -> RunClock:
    """New versions open at run_ts; versions it closes end gap_minutes before
    it; closed versions ending at or before run_ts - retention_days are purged."""
    return RunClock(
        run_ts=run_ts,
        close_ts=run_ts - dt.timedelta(minutes=gap_minutes),
        purge_cutoff=run_ts - dt.timedelta(days=retention_days),
    )


def covered_day_bounds(valid_from: Column, valid_to: Column, hour: int = 12) -> tuple[Column, Column]:
    """First and last calendar day whose instant at `hour`:00 lies in
    [valid_from, valid_to] (valid_to NULL meaning open-ended, returned as
    NULL).  A version that covers no such instant gets first > last."""
    noon = F.make_interval(hours=F.lit(hour))
    first = F.when(
        valid_from <= (F.to_date(valid_from).cast("timestamp_ntz") + noon),
        F.to_date(valid_from),
    ).otherwise(F.date_add(F.to_date(valid_from), 1))
    last = F.when(
        valid_to >= (F.to_date(valid_to).cast("timestamp_ntz") + noon),
        F.to_date(valid_to),
    ).otherwise(F.date_sub(F.to_date(valid_to), 1))
    return first, last
