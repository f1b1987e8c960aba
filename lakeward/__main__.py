"""Command line: rebuild the warehouse from a folder of CSV extracts, or refresh one stored layer.

    python -m lakeward rebuild --source /landing/2025-01-07 --store /warehouse [--run-ts ...] [--as-of ...]
    python -m lakeward refresh-silver --store /warehouse [--run-ts ...] [--as-of ...]
    python -m lakeward refresh-gold --store /warehouse [--run-ts ...] [--as-of ...]

Reads ``<source>/<table>.csv`` for the six extracts, runs the bronze loads, the silver
layer, the gold layer and the seven scoreboards, and publishes everything in one commit
under ``--store``. The refreshes read stored bronze, or stored silver, alone. Prints the rows written per table. Exits non-zero, publishing nothing,
when any step fails.
"""

from __future__ import annotations

import argparse
import datetime as dt

from lakeward.plans.refresh import refresh_gold, refresh_silver
from lakeward.plans.warehouse import rebuild
from lakeward.session import RunContext, build_session
from lakeward.sources.store import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeward")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("rebuild", help="CSV extracts to the published star schema")
    run.add_argument("--source", required=True, help="folder holding <table>.csv for the six extracts")
    run.add_argument("--no-line-breaks", action="store_true",
                     help="no field of the extracts holds a line break, so several tasks can read one file")
    silver = sub.add_parser("refresh-silver", help="stored bronze to the silver tables")
    gold = sub.add_parser("refresh-gold", help="stored silver to the published star schema")
    for command in (run, silver, gold):
        command.add_argument("--store", required=True, help="shared folder of the versioned table store")
        command.add_argument("--run-ts", help="load time stamped on rows (ISO, UTC); default now")
        command.add_argument("--as-of", help="day that counts as today (ISO date); default the run day")
        command.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)

    ctx = RunContext(
        run_ts=dt.datetime.fromisoformat(args.run_ts) if args.run_ts else RunContext().run_ts,
        as_of=dt.date.fromisoformat(args.as_of) if args.as_of else None,
    )
    spark = build_session(master=args.master)
    store = TableStore(spark, args.store)
    if args.command == "rebuild":
        rebuild(store, args.source, ctx, multiline=not args.no_line_breaks).orderBy("layer", "table_name").show(truncate=False)
        return
    refresh = refresh_silver if args.command == "refresh-silver" else refresh_gold
    for table, rows in refresh(store, ctx).items():
        print(table, rows.count())


if __name__ == "__main__":
    main()
