"""Keep-last-arrival snapshots of the NVD catalog: upsert and daily refresh.

The winner per CVE id is chosen with ``max_by`` over the arrival order
``(pulled_at, arrival, landing_id)``. Unlike a ``row_number`` window, the
aggregate runs a partial (map-side) step first, so an id that recurs in a
large share of all landed rows collapses to one row per input partition
before the shuffle instead of landing whole in one task.

A full pull lists every entry that the catalog still has. A snapshot therefore
starts from the newest one; entries last seen before it are gone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlens.operators import nvd as nvd_ops
from vulnlens.policy import DEFAULT_POLICY, Policy

ORDER_COLUMNS = ("pulled_at", "arrival", "landing_id")


def keep_last(df: DataFrame, key: str, order: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """One row per ``key``: the row greatest in ``order``; all columns kept whole."""
    payload = [c for c in df.columns if c != key]
    winner = F.max_by(F.struct(*payload), F.struct(*order)).alias("__w")
    return df.groupBy(key).agg(winner).select(key, "__w.*")


def upsert_snapshot(old: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Apply ``delta`` onto ``old``: per key, the last-arriving delta row replaces the old row whole.

    A key without delta rows keeps its last-arriving old row. Nothing is
    deleted, and the winner replaces the old row even when its own
    timestamps are older. Applying the same delta twice gives the same rows.
    """
    tagged = old.withColumn("__batch", F.lit(0)).unionByName(delta.withColumn("__batch", F.lit(1)))
    return keep_last(tagged, key, ("__batch",) + ORDER_COLUMNS).drop("__batch")


# Column order of a stored snapshot: key, winning landing id, its arrival
# order (needed to apply the next day's pulls) and the flat catalog columns.
SNAPSHOT_ORDER = ("NVD_CVE_ID", "landing_id", "pulled_at", "arrival") + tuple(nvd_ops.FLAT_COLUMNS[1:])


def counting_rows(nvd: DataFrame, before: dt.date, policy: Policy = DEFAULT_POLICY,
                  since: dt.date | dt.datetime | None = None) -> DataFrame:
    """Flat rows of the pulls a snapshot is built from.

    Pulls made before ``before`` (and from ``since`` on, if given); rows not
    rejected, with a usable metric, and inside their pull's window.
    """
    cond = F.col("pulled_at") < nvd_ops.ntz(before)
    if since is not None:
        cond = cond & (F.col("pulled_at") >= nvd_ops.ntz(since))
    rows = nvd.where(cond & nvd_ops.not_rejected() & nvd_ops.in_pull_window())
    rows = rows.withColumn("arrival", nvd_ops.arrival())
    return nvd_ops.nvd_flatten(rows, policy, keep=("pulled_at", "arrival"))


def full_pulls(nvd: DataFrame) -> list[dt.datetime]:
    """When each full pull was made, the newest last; one a month."""
    return sorted(row.pulled_at for row in nvd.where("pull_kind = 'full'").select("pulled_at").distinct().collect() if row.pulled_at)


def newest_full_pull(pulls: list[dt.datetime], as_of: dt.date) -> dt.datetime | None:
    return max((pull for pull in pulls if pull.date() <= as_of), default=None)


def still_listed(snapshot: DataFrame, full_pull: dt.datetime | None) -> DataFrame:
    """The rows that arrived with or after the full pull; all if there was none."""
    return snapshot if full_pull is None else snapshot.where(F.col("pulled_at") >= nvd_ops.ntz(full_pull))


def rebuild_snapshot(nvd: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY,
                     columns: tuple[str, ...] = SNAPSHOT_ORDER[4:]) -> DataFrame:
    """The snapshot as of ``as_of`` built from the newest full pull and those after it, with these catalog ``columns``."""
    rows = counting_rows(nvd, as_of + dt.timedelta(days=1), policy, since=newest_full_pull(full_pulls(nvd), as_of))
    wanted = SNAPSHOT_ORDER[:4] + tuple(columns)
    return keep_last(rows.select(*wanted), "NVD_CVE_ID").select(*wanted)


def advance_snapshot(previous: DataFrame, nvd: DataFrame, as_of: dt.date,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Yesterday's snapshot with the pulls made on ``as_of`` applied onto it; a full pull also ends what it no longer lists."""
    day = counting_rows(nvd, as_of + dt.timedelta(days=1), policy, since=as_of)
    columns = previous.drop("snapshot_date").columns
    merged = keep_last(previous.select(*columns).unionByName(day.select(*columns)), "NVD_CVE_ID").select(*SNAPSHOT_ORDER)
    return still_listed(merged, newest_full_pull(full_pulls(nvd.where(F.col("pulled_at") >= nvd_ops.ntz(as_of))), as_of))


HISTORY_COLUMNS = ("NVD_Vulnerability_Status", "NVD_version", "NVD_vectorString", "NVD_Patch")


def version_history(nvd: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """When each CVE's snapshot row held which status, version, vector and patch flag.

    One row per id and unbroken run of days with equal values, from
    ``valid_from`` through ``valid_to`` (NULL: still valid on ``as_of``). Pulls
    arrive in day order, so a day's last row is that day's snapshot row, and no
    snapshot has to be built. An entry that a later full pull no longer lists keeps its last values. An id has at most
    one row per day in the window, however often it was landed.
    """
    rows = counting_rows(nvd, as_of + dt.timedelta(days=1), policy).withColumn("valid_from", F.to_date("pulled_at"))
    days = rows.groupBy("NVD_CVE_ID", "valid_from").agg(F.max_by(F.struct(*HISTORY_COLUMNS), F.struct(*ORDER_COLUMNS)).alias("entry"))
    by_day = Window.partitionBy("NVD_CVE_ID").orderBy("valid_from")
    changes = days.withColumn("before", F.lag("entry").over(by_day)).where(~F.col("entry").eqNullSafe(F.col("before")))
    return changes.select("NVD_CVE_ID", "valid_from", F.date_sub(F.lead("valid_from").over(by_day), 1).alias("valid_to"), "entry.*")
