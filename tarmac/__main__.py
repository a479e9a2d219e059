"""Command line for the jobs, for use with spark-submit or plain python.

    python -m tarmac clean RAW PREFIX [--policy strict|keep_cancelled] [--raw-format parquet|csv]
    python -m tarmac scale RAW OUT_DIR PCT [--raw-format ...]
    python -m tarmac carrier-report LINES OUT [--lines-format text|parquet] [--rejects PATH]
    python -m tarmac band-report RECORDS OUT
    python -m tarmac band-report-ranked RECORDS OUT [--table NAME]
    python -m tarmac raw-band-report RAW PREFIX OUT [--policy ...]
    python -m tarmac raw-carrier-report RAW PREFIX OUT
    python -m tarmac preview band|carrier RECORDS [--rows N]

Paths are any URI Spark can read (local, HDFS, object stores). The session
is taken from the environment (spark-submit settings) or created with the
defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tarmac.operators.bands import band_report
from tarmac.operators.carriers import carrier_report
from tarmac.plans import jobs
from tarmac.schema import PREVIEW_ROWS, SUPPORTED_PERCENTAGES
from tarmac.sinks.preview import band_preview, carrier_preview
from tarmac.sources.records import read_records


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tarmac", description="Flight punctuality jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)

    c = sub.add_parser("clean", help="clean a raw export into <prefix>_parquet and <prefix>_csv")
    c.add_argument("raw")
    c.add_argument("prefix")
    c.add_argument("--policy", choices=("strict", "keep_cancelled"), default="strict")
    c.add_argument("--raw-format", choices=("parquet", "csv"), default="parquet")

    s = sub.add_parser("scale", help="sample or replicate the strictly cleaned export")
    s.add_argument("raw")
    s.add_argument("out_dir")
    s.add_argument("pct", type=int, help=f"one of {', '.join(map(str, SUPPORTED_PERCENTAGES))}")
    s.add_argument("--raw-format", choices=("parquet", "csv"), default="parquet")

    cr = sub.add_parser("carrier-report", help="carrier report from headerless lines")
    cr.add_argument("lines")
    cr.add_argument("out")
    cr.add_argument("--lines-format", choices=("text", "parquet"), default="text")
    cr.add_argument("--rejects", help="where to keep the malformed lines, with reasons")

    b = sub.add_parser("band-report", help="one-scan band report through a named view")
    b.add_argument("records")
    b.add_argument("out")

    br = sub.add_parser("band-report-ranked", help="ranked-cause band report through an external table")
    br.add_argument("records")
    br.add_argument("out")
    br.add_argument("--table", default="flights_ranked_source")

    rb = sub.add_parser("raw-band-report", help="clean, store and report the band statistics")
    rb.add_argument("raw")
    rb.add_argument("prefix")
    rb.add_argument("out")
    rb.add_argument("--policy", choices=("strict", "keep_cancelled"), default="strict")
    rb.add_argument("--raw-format", choices=("parquet", "csv"), default="parquet")

    rc = sub.add_parser("raw-carrier-report", help="clean, store as text and report per carrier")
    rc.add_argument("raw")
    rc.add_argument("prefix")
    rc.add_argument("out")
    rc.add_argument("--raw-format", choices=("parquet", "csv"), default="parquet")

    pv = sub.add_parser("preview", help="print the first report rows in key order")
    pv.add_argument("report", choices=("band", "carrier"))
    pv.add_argument("records", help="typed flight records in Parquet")
    pv.add_argument("--rows", type=int, default=PREVIEW_ROWS)
    return p


def run(args: argparse.Namespace, spark: SparkSession):
    """Run one parsed command; returns the job's main DataFrame."""
    if args.job == "clean":
        return jobs.clean_job(spark, args.raw, args.prefix, args.policy, args.raw_format)
    if args.job == "scale":
        return jobs.scale_job(spark, args.raw, args.out_dir, args.pct, args.raw_format)
    if args.job == "carrier-report":
        return jobs.carrier_report_job(spark, args.lines, args.out, args.lines_format, args.rejects)
    if args.job == "band-report":
        return jobs.band_report_job(spark, args.records, args.out)
    if args.job == "band-report-ranked":
        return jobs.band_report_ranked_job(spark, args.records, args.out, args.table)
    if args.job == "raw-band-report":
        return jobs.raw_band_report_job(spark, args.raw, args.prefix, args.out, args.policy, args.raw_format)
    if args.job == "raw-carrier-report":
        return jobs.raw_carrier_report_job(spark, args.raw, args.prefix, args.out, args.raw_format)
    if args.job == "preview":
        records = read_records(spark, args.records)
        if args.report == "band":
            return band_preview(band_report(records), args.rows)
        return carrier_preview(carrier_report(records), args.rows)
    raise ValueError(f"unknown job {args.job!r}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.job == "scale":
        # Reject unsupported sizes before a session is even started.
        from tarmac.operators.scaling import check_percentage

        try:
            check_percentage(args.pct)
        except ValueError as exc:
            print(exc, file=sys.stderr)
            return 2
    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    result = run(args, spark)
    if args.job == "preview":
        for row in result.collect():
            print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
