"""End-to-end jobs from storage to storage.

Each job takes its input and output locations as arguments, runs a plan
composed of the operators, writes its outputs (replacing earlier ones) and
returns the DataFrame of its main result, so callers can inspect or chain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.bands import band_cause_partials, band_report, band_report_ranked_from_partials
from tarmac.operators.carriers import carrier_report
from tarmac.operators.cleaning import clean
from tarmac.operators.scaling import check_percentage, scale_flights
from tarmac.plans.spark_sql import BAND_REPORT as BAND_REPORT_SQL
from tarmac.schema import BAND_KEY, CARRIER_KEY, SAMPLE_SEED
from tarmac.session import shared_dir
from tarmac.sinks.files import write_csv, write_flight_dataset, write_parquet, write_single_text_file, write_text
from tarmac.sinks.render import (
    BAND_REPORT_HEADER,
    BAND_REPORT_HEADER_UPPER,
    band_report_body,
    carrier_report_lines,
)
from tarmac.sources.lines import flight_line_rejects, parse_flight_lines, read_lines
from tarmac.sources.raw import read_raw_export, select_flight_columns
from tarmac.sources.records import query_named, read_records, register_external_table


def _materialized(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Compute a finished report once and keep it in the shared checkpoint
    folder, so that writing it and handing it back to the caller do not
    compute it twice; its lineage is cut there as well."""
    shared_dir(spark)
    return report.checkpoint(eager=True)


def clean_job(
    spark: SparkSession, raw_path: str, prefix: str, policy: str = "strict", raw_format: str = "parquet"
) -> DataFrame:
    """Clean the raw export and store it as ``<prefix>_parquet`` and
    ``<prefix>_csv``; returns the stored Parquet rows."""
    cleaned = clean(select_flight_columns(read_raw_export(spark, raw_path, raw_format)), policy)
    parquet_path, _ = write_flight_dataset(spark, cleaned, prefix)
    return read_records(spark, parquet_path)


def scale_job(
    spark: SparkSession, raw_path: str, out_dir: str, pct: int, raw_format: str = "parquet", seed: int = SAMPLE_SEED
) -> DataFrame:
    """Strictly clean the raw export, then sample (pct <= 100) or replicate
    (pct > 100) it, and store ``flights_sample_<pct>_parquet`` and ``_csv``
    under ``out_dir``. The size is checked before anything is read."""
    pct = check_percentage(pct)
    cleaned = clean(select_flight_columns(read_raw_export(spark, raw_path, raw_format)), "strict")
    scaled = scale_flights(cleaned, pct, seed)
    parquet_path, _ = write_flight_dataset(spark, scaled, f"{out_dir.rstrip('/')}/flights_sample_{pct}")
    return read_records(spark, parquet_path)


def write_band_report(spark: SparkSession, report: DataFrame, path: str, header=BAND_REPORT_HEADER) -> str:
    """Write a band report as one tab-separated file with a header line, rows
    in origin then month order."""
    return write_single_text_file(spark, "\t".join(header), band_report_body(report), list(BAND_KEY), path)


def band_report_job(spark: SparkSession, records_path: str, out_path: str, view: str = "flights") -> DataFrame:
    """The one-scan band report over Parquet records, as SQL over the name
    ``view``, written as one tab-separated file with a header."""
    report = _materialized(spark, query_named(read_records(spark, records_path), view, BAND_REPORT_SQL))
    write_band_report(spark, report, out_path)
    return report.orderBy(*BAND_KEY)


def band_report_ranked_job(
    spark: SparkSession, records_location: str, out_path: str, table: str = "flights_ranked_source"
) -> DataFrame:
    """The ranked-cause band report read through an external catalog table
    declared over the Parquet location, written with the upper-case header.

    The per-cause partial counters are computed once and kept; the band
    statistics and the ranked causes are both derived from them, so the
    table is scanned once although the report joins two aggregates."""
    flights = register_external_table(spark, table, records_location)
    partials = _materialized(spark, band_cause_partials(flights))
    report = _materialized(spark, band_report_ranked_from_partials(partials))
    write_band_report(spark, report, out_path, BAND_REPORT_HEADER_UPPER)
    return report.orderBy(*BAND_KEY)


def carrier_report_job(
    spark: SparkSession,
    lines_path: str,
    out_path: str,
    lines_format: str = "text",
    rejects_path: str | None = None,
) -> DataFrame:
    """The carrier report from headerless lines read by position, written as
    labelled text lines in carrier and origin order. Malformed lines are
    left out; with ``rejects_path`` they are kept there, with the reason,
    as a quarantine output."""
    lines = read_lines(spark, lines_path, lines_format)
    if rejects_path:
        write_parquet(flight_line_rejects(lines), rejects_path)
    report = _materialized(spark, carrier_report(parse_flight_lines(lines)))
    write_text(carrier_report_lines(report.orderBy(*CARRIER_KEY)), out_path, column="line")
    return report


def raw_band_report_job(
    spark: SparkSession, raw_path: str, prefix: str, out_path: str, policy: str = "strict", raw_format: str = "parquet"
) -> DataFrame:
    """Clean the raw export under ``policy``, store it as ``<prefix>_parquet``,
    and write the band report of the stored rows as one tab-separated file."""
    cleaned = clean(select_flight_columns(read_raw_export(spark, raw_path, raw_format)), policy)
    write_parquet(cleaned, f"{prefix}_parquet")
    report = _materialized(spark, band_report(read_records(spark, f"{prefix}_parquet")))
    write_band_report(spark, report, out_path)
    return report.orderBy(*BAND_KEY)


def raw_carrier_report_job(
    spark: SparkSession, raw_path: str, prefix: str, out_path: str, raw_format: str = "parquet"
) -> DataFrame:
    """Strictly clean the raw export, store it as headerless text in
    ``<prefix>_csv``, and build the carrier report from that text."""
    cleaned = clean(select_flight_columns(read_raw_export(spark, raw_path, raw_format)), "strict")
    write_csv(cleaned, f"{prefix}_csv")
    return carrier_report_job(spark, f"{prefix}_csv", out_path, "text")
