"""Command line: ``python -m ledgerflow daily|ingest|refresh|repair ...``.

``daily`` loads the new workbooks of a folder and publishes the marts, ``ingest``
loads tables of decoded cells, ``refresh`` checks the raw table and publishes the marts,
``repair`` takes repeated loads out of the raw table.
Locations come from the arguments or, when omitted, from the session
configuration keys ``spark.ledgerflow.<location>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerflow.plans.jobs import RefreshResult, ingest, refresh, repair_raw_table
from ledgerflow.session import prepare
from ledgerflow.sources.raw_table import RawTable
from ledgerflow.sources.tables import export_files, export_rows
from ledgerflow.sources.workbooks import folder_arrivals
from ledgerflow.streaming.inbox import load_new_workbooks

LOCATIONS = ("inbox", "archive", "work", "raw", "snapshots", "staging", "marts", "catalog")


def _print_refresh(result: RefreshResult) -> None:
    for row in result.report:
        print(*row, sep="\t")
    print("published" if result.published else "a check failed; previous marts kept")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    parser.add_argument("job", choices=("daily", "ingest", "refresh", "repair"))
    for name in LOCATIONS:
        parser.add_argument(f"--{name}")
    parser.add_argument("--history", action="append", default=[], help="read-only earlier raw loads (repeatable)")
    parser.add_argument("--strict", action="store_true", help="loads: every text column has a length limit")
    parser.add_argument("--new-only", action="store_true", help="loads: skip transactions that were loaded before")
    args = parser.parse_args(argv)
    spark = prepare(SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate())

    def setting(name: str) -> str:
        value = getattr(args, name) or spark.conf.get(f"spark.ledgerflow.{name}", None)
        if not value:
            raise SystemExit(f"missing --{name} (or spark.ledgerflow.{name} in the session configuration)")
        return value

    raw = RawTable(spark, setting("raw"), history=tuple(args.history))
    if args.job == "daily":
        arrivals = folder_arrivals(spark, setting("inbox"))
        result = load_new_workbooks(
            spark, arrivals, setting("archive"), setting("work"), raw, setting("marts"), setting("catalog"),
            strict=args.strict, new_only=args.new_only,
        )
        if result:
            _print_refresh(result)
        else:
            print("no new rows")
    elif args.job == "ingest":
        inbox = setting("inbox")
        files, rows = export_files(spark, inbox), export_rows(spark, inbox)
        loaded = ingest(
            spark, files, rows, raw, setting("snapshots"), setting("staging"), strict=args.strict, new_only=args.new_only
        )
        print(f"appended {loaded.appended} rows (skipped {loaded.skipped}) as batch {loaded.batch_id}")
    elif args.job == "repair":
        before = raw.read().count()
        left = repair_raw_table(spark, raw, setting("catalog")).count()
        print(f"removed {before - left} of {before} rows")
    else:
        raw.ensure()
        _print_refresh(refresh(spark, raw.paths, setting("marts"), setting("catalog")))


if __name__ == "__main__":
    main()
