"""Command line: run the persona, campaign and church reports over a folder of extracts.

    python -m donorscope DATA_DIR OUT_DIR [--format csv|parquet] [--as-of-year 2024]
                         [--report-year 2024] [--master local[*]]

Prints one status line per analysis and exits non-zero when any analysis
was skipped or failed. On a cluster, submit it with ``spark-submit`` and let
the cluster's settings (including ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import sys

from donorscope.plans.personas import AS_OF_YEAR
from donorscope.plans.reports import run_report
from donorscope.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="donorscope", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding the six extracts (Parquet tables or CRM CSV exports)")
    parser.add_argument("out_dir", help="folder the report tables are written under")
    parser.add_argument("--format", default="csv", choices=("csv", "parquet"), help="report table format")
    parser.add_argument("--as-of-year", type=int, default=AS_OF_YEAR, help="year ages and dormancy are measured at")
    parser.add_argument("--report-year", type=int, default=None, help="comparison year (default: as-of year)")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    status = run_report(spark, args.data_dir, args.out_dir, args.as_of_year, args.report_year, args.format)
    rows = status.collect()
    for row in rows:
        missing = f" missing: {', '.join(row.missing)}" if row.missing else ""
        print(f"{row.analysis}: {row.status}{missing}")
    return 0 if all(row.status == "ok" for row in rows) else 1


if __name__ == "__main__":
    sys.exit(main())
