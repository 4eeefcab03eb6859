"""Run parameters of the daily job: the run date and the scheduled run time.

The run date is always an argument. When a job entry point is called
without one, it is taken from the landed data: the date of the latest NVD
pull, i.e. the run that pull was made for. Nothing reads the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The daily job starts at this UTC time, after the morning pulls have landed.
RUN_TIME = dt.time(2, 30)

# Days of NVD delta overlap after the previous run.
DELTA_OVERLAP_DAYS = 2


def latest_pull_date(nvd: DataFrame) -> dt.date:
    """Date of the latest landed NVD pull (a one-row aggregate)."""
    value = nvd.agg(F.max(F.to_date("pulled_at")).alias("d")).first()["d"]
    if value is None:
        raise RuntimeError("no NVD pull has landed")
    return value


def resolve_as_of(nvd: DataFrame, as_of: dt.date | None) -> dt.date:
    return as_of if as_of is not None else latest_pull_date(nvd)


def scored_day(epss: DataFrame, day: dt.date | None) -> dt.date:
    """The given day, or the last one that has exploit probabilities."""
    day = day or epss.agg(F.max("data_date")).first()[0]
    if day is None:
        raise RuntimeError("no exploit probabilities have landed")
    return day


def run_moment(as_of: dt.date) -> dt.datetime:
    """The scheduled start of the run for ``as_of``."""
    return dt.datetime.combine(as_of, RUN_TIME)
