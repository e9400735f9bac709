"""Command line: combine workbook folders and report on ledgers with Spark.

    python -m sparkledger combine --input /data/buku-akaun --output /data/ledger
    python -m sparkledger summary /data/ledger
    python -m sparkledger net /data/ledger --grain monthly --exclude-transfers

On a cluster, pass this file to ``spark-submit`` with the package on
``--py-files``; the session picks up the cluster's settings.  Reports are
printed, or written as Parquet with ``--output``.  Writes refuse to replace
existing data unless ``--replace`` is given.
"""

from __future__ import annotations

import argparse
import sys

from sparkledger.functions.periods import Grain
from sparkledger.operators import reports
from sparkledger.operators.combine import combine_decoded
from sparkledger.operators.ingest import IngestOptions
from sparkledger.plans.workbooks import stage_decoded
from sparkledger.schema import MONTH_SHEETS, TRANSFER_CATEGORY
from sparkledger.session import build_session
from sparkledger.sources import workbooks as wb
from sparkledger.sources.storage import read_ledger, write_csv, write_parquet


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sparkledger", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("combine", help="combine a folder of ledger workbooks into one ledger table")
    c.add_argument("--input", required=True, help="folder holding .xlsx workbooks (searched recursively)")
    c.add_argument("--output", required=True, help="folder for the ledger table")
    c.add_argument("--rejects", help="folder for the list of rejected workbooks")
    c.add_argument("--sheets", nargs="*", default=list(MONTH_SHEETS), help="sheets to read, in order")
    c.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    c.add_argument("--float32", action="store_true", help="write CSV amounts as 32-bit floats")
    c.add_argument("--check-headers", action="store_true", help="reject workbooks whose later headers differ")
    c.add_argument("--as-written", action="store_true", help="use the legacy cent and date formulas")
    c.add_argument("--keep", nargs="*", default=[], help="extra header columns to keep as text, such as Nota")
    c.add_argument("--replace", action="store_true", help="replace existing output")

    for name, text in (("summary", "total, mean and extremes per account and currency"),
                       ("net", "net flow per account, currency and period")):
        r = sub.add_parser(name, help=text)
        r.add_argument("ledger", help="Parquet ledger table")
        r.add_argument("--output", help="write the report as Parquet here instead of printing it")
        r.add_argument("--replace", action="store_true", help="replace existing output")
        r.add_argument("--rows", type=int, help="print only this many rows")
        if name == "net":
            r.add_argument("--grain", choices=[g.value for g in Grain], default=Grain.MONTHLY.value)
            r.add_argument("--exclude-transfers", action="store_true", help="leave out transfer rows")
            r.add_argument("--ordered", action="store_true", help="sort by currency, account, period")
        else:
            r.add_argument("--float32", action="store_true", help="mean and extremes on 32-bit floats")
            r.add_argument(
                "--grain",
                choices=[g.value for g in Grain],
                help="summarise per period of this grain instead of over all time",
            )
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    mode = "overwrite" if args.replace else "errorifexists"
    if args.command == "combine":
        modes = ("truncate", "nearest") if args.as_written else ("round", "calendar")
        options = IngestOptions(*modes, extra_columns=tuple(args.keep))
        files = wb.read_workbook_files(spark, args.input)
        staged = stage_decoded(spark, files, args.sheets)
        combined = combine_decoded(staged.decoded, options=options, check_headers=args.check_headers)
        ledger = combined.ledger.drop("path")
        if args.format == "csv":
            write_csv(ledger, args.output, mode=mode, float32=args.float32)
        else:
            write_parquet(ledger, args.output, mode=mode)
        if args.rejects:
            write_parquet(combined.rejects, args.rejects, mode=mode)
        return 0
    ledger = read_ledger(spark, args.ledger)
    if args.command == "summary":
        if args.grain:
            out = reports.period_summary(ledger, args.grain)
        else:
            out = reports.summarize_float32(ledger) if args.float32 else reports.summarize(ledger)
    else:
        ignore = TRANSFER_CATEGORY if args.exclude_transfers else None
        out = reports.net(ledger, args.grain, ignore_category=ignore, ordered=args.ordered)
    if args.output:
        write_parquet(out, args.output, mode=mode)
    else:
        print(*out.columns, sep="\t")
        for row in (out if args.rows is None else out.limit(args.rows)).toLocalIterator():
            print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
