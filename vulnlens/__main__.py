"""Command line: run a vulnlens job over a folder of landed tables.

    python -m vulnlens daily   --tables <dir> --out <dir> [--as-of YYYY-MM-DD] [--as-coded]
    python -m vulnlens refresh --tables <dir> --out <dir> [--as-of YYYY-MM-DD]
    python -m vulnlens mitre   --tables <dir> --out <dir> [--as-of YYYY-MM-DD]
    python -m vulnlens replay  --tables <dir> --out <dir>

Outputs are dated partitions under ``--out``; rerunning a date replaces it.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from vulnlens.policy import AS_CODED_POLICY, DEFAULT_POLICY
from vulnlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vulnlens")
    parser.add_argument("job", choices=["daily", "refresh", "mitre", "replay"])
    parser.add_argument("--tables", required=True, help="folder holding one Parquet dataset per landed source")
    parser.add_argument("--out", required=True, help="folder for the dated outputs")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="run date (default: latest pull)")
    parser.add_argument("--as-coded", action="store_true", help="reproduce the historical scoring behaviour")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)

    spark = build_session(args.master)
    from vulnlens.plans import catalog_jobs, report_jobs

    policy = AS_CODED_POLICY if args.as_coded else DEFAULT_POLICY
    if args.job == "daily":
        result = report_jobs.daily_rescore(spark, args.tables, args.as_of, out=args.out, policy=policy)
    elif args.job == "refresh":
        result = catalog_jobs.nvd_catalog_refresh(spark, args.tables, args.as_of, out=args.out, policy=policy)
    elif args.job == "mitre":
        result = catalog_jobs.mitre_catalog_build(spark, args.tables, args.as_of, out=args.out)
    else:
        result = catalog_jobs.replay_daily_refresh(spark, args.tables, out=args.out)
    logging.getLogger("vulnlens").info("%s wrote %d rows under %s", args.job, result.count(), args.out)
    spark.stop()


if __name__ == "__main__":
    main()
