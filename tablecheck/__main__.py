"""Run tablecheck jobs from the command line.

    python -m tablecheck TABLES_DIR [--job combined_summary] [--report-dir DIR] [--output DIR]
                         [--complete MODULE:FUNCTION]

TABLES_DIR holds one Parquet folder or file per table (sport_events.parquet,
players.parquet, trial_balance.parquet, payroll.parquet,
vendor_payments.parquet, rule_catalog.parquet); for assessment_from_exports it
holds a folder of workbooks and CSV files per table.  The job's result is shown,
or written as Parquet to --output.  Jobs that ask a language model need
--complete, a function that takes a chat request and returns the answer's text.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tablecheck.plans import (audit, combined, consistency, contracts, history, hotspots, insights, payroll, players,
                              profiles, quarantine, repairs, sport_events, trial_balance, vendor_payments)
from tablecheck.session import builder
from tablecheck.streaming import payments as payment_streams
from tablecheck.streaming import payroll as payroll_stream
from tablecheck.streaming import sport_events as sport_event_stream

MODULES = [combined, sport_events, trial_balance, payroll, vendor_payments, players, profiles, consistency,
           quarantine, repairs, audit, history, hotspots, contracts, insights, payment_streams, payroll_stream, sport_event_stream]


def jobs() -> dict:
    """Every job of the ready-made suites: public functions taking (spark, tables_dir, ...)."""
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    ap = argparse.ArgumentParser(prog="tablecheck", description=__doc__.splitlines()[0])
    ap.add_argument("tables_dir")
    ap.add_argument("--job", default="combined_summary", choices=sorted(known))
    ap.add_argument("--report-dir", default=None)
    ap.add_argument("--output", default=None)
    ap.add_argument("--complete", default=None, metavar="MODULE:FUNCTION")
    args = ap.parse_args(argv)
    fn = known[args.job]
    takes = inspect.signature(fn).parameters
    kwargs = {"report_dir": args.report_dir} if "report_dir" in takes else {}
    if "complete" in takes:
        if not args.complete:
            ap.error(f"{args.job} needs --complete")
        module, _, name = args.complete.partition(":")
        kwargs["complete"] = getattr(importlib.import_module(module), name)
    spark = builder().getOrCreate()
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
