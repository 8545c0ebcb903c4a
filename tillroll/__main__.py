"""Command line: run one report over a folder of tables and write it out.

    python -m tillroll list
    python -m tillroll run kpi_summary --tables /data/pos --out /reports/kpi [--format csv]

Reports are the ``(spark, tables_dir)`` functions of :mod:`tillroll.plans`;
the full reload has its own entry point, ``python -m tillroll.plans.jobs``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import approximate, jobs, modeling, retail
from tillroll.session import build_session
from tillroll.sources import sinks


def reports() -> dict:
    """Every public ``(spark, tables_dir)`` report function, by name."""
    found = {}
    for module in (retail, approximate, modeling, jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write it")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding invoice_lines.parquet")
    run.add_argument("--out", required=True, help="output folder, replaced if it exists")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    found = reports()
    if args.command == "list":
        for name, fn in found.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.report not in found:
        parser.error(f"unknown report {args.report!r}; see 'list'")
    spark = build_session(f"tillroll-{args.report}")
    df = found[args.report](spark, args.tables)
    if args.format == "csv":
        rows = sinks.write_csv_report(df, args.out)
    else:
        rows = sinks.write_table(df, args.out).count()
    print(f"{args.report}: {rows} rows written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
