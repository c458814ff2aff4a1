"""Command line: evaluate the audit rules for a report date and publish their outputs.

    python -m cohortscan suite --tables DIR --out DIR [--report-date YYYY-MM-DD]

reads the input tables from ``DIR`` (one Parquet file or folder per table), evaluates the three
rules for the report date (default: today in UTC) and writes, under ``--out``:

- ``history/``   the long table of all reports, with this date's rows replaced (read it with
  ``cohortscan.plans.history.read_history``);
- ``extracts/``  one text extract per rule and date.

Rerunning a date replaces that date's outputs.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cohortscan import jobs
from cohortscan.model import Period
from cohortscan.plans import extracts_out as X
from cohortscan.plans import history as H
from cohortscan.plans import rules as R
from cohortscan.plans import suite as S
from cohortscan.storage import new_output_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortscan")
    sub = parser.add_subparsers(dest="command", required=True)
    suite = sub.add_parser("suite", help="evaluate all rules for one report date")
    suite.add_argument("--tables", required=True)
    suite.add_argument("--out", required=True)
    suite.add_argument("--report-date", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("cohortscan").getOrCreate()
    period = Period.ending(args.report_date)
    inputs = jobs.inputs(spark, args.tables)
    rules, lines = [], None
    for rule in R.DEFAULT_RULES:
        report = X.store_report(rule.report(inputs, period), f"{new_output_dir(spark, 'reports')}/{rule.name}")
        rules.append(R.Rule(rule.name, lambda *_, report=report: report, rule.ladder))
        part = X.extract_lines(report, rule.name, period.report_date)
        lines = part if lines is None else lines.unionByName(part)
    H.merge_suite(S.rule_suite(inputs, period, rules), f"{args.out}/history", [period.report_date])
    X.write_extracts(lines, f"{args.out}/extracts")
    print(f"report date {period.report_date.isoformat()} written to {args.out} at {dt.datetime.now(dt.timezone.utc):%H:%M} UTC")


if __name__ == "__main__":
    main()
