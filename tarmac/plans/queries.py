"""Named queries over a folder of flight tables.

Each function takes a SparkSession and a folder holding the tables
``flights_raw.parquet`` (the raw export), ``flight_records.parquet`` (typed
records) and ``flight_lines.parquet`` (one headerless text line per row), and
returns the query's result as a DataFrame. Queries that write files put them
below the session's shared scratch folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.predicates import departure_band, is_late
from tarmac.operators import bands, carriers
from tarmac.operators.cleaning import clean
from tarmac.operators.scaling import check_percentage, replicate_flights, sample_flights
from tarmac.plans import jobs
from tarmac.schema import FLIGHT_COLUMNS
from tarmac.session import scratch_path
from tarmac.sinks.files import read_numbered_lines, write_csv, write_text
from tarmac.sinks.preview import band_preview as _band_preview
from tarmac.sinks.preview import carrier_preview as _carrier_preview
from tarmac.sinks.render import carrier_report_lines as _carrier_lines
from tarmac.sinks.render import records_to_lines as _records_to_lines
from tarmac.sources.lines import flight_line_rejects as _rejects
from tarmac.sources.lines import parse_flight_lines as _parse
from tarmac.sources.lines import read_lines
from tarmac.sources.raw import read_raw_export, select_flight_columns
from tarmac.sources.records import read_clean_csv, read_records, register_external_table


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export, nine columns cast by name, no row removed."""
    return select_flight_columns(read_raw_export(spark, _path(data_dir, "flights_raw"), "parquet"))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed flight records."""
    return read_records(spark, _path(data_dir, "flight_records"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight lines as a ``value`` column."""
    return read_lines(spark, _path(data_dir, "flight_lines"), "parquet")


# Sources and cleaning -------------------------------------------------------


def raw_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the nine report columns cast to their types."""
    return raw_rows(spark, data_dir)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cleaned raw rows, stored as Parquet and headerless CSV; returns
    the stored Parquet rows."""
    return jobs.clean_job(spark, _path(data_dir, "flights_raw"), scratch_path(spark, "clean"), "strict")


def clean_flights_keep_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned raw rows that keep cancelled flights without delays; stored as
    Parquet and headerless CSV; returns the stored Parquet rows."""
    return jobs.clean_job(spark, _path(data_dir, "flights_raw"), scratch_path(spark, "clean"), "keep_cancelled")


def clean_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cleaned rows written as headerless CSV and read back by
    position with the declared types."""
    path = write_csv(clean(raw_rows(spark, data_dir), "strict"), scratch_path(spark, "clean_csv"))
    return read_clean_csv(spark, path)


def parse_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed flight lines as typed nine-column rows."""
    return _parse(lines(spark, data_dir))


def flight_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed flight lines with the reason each was dropped, kept as a
    quarantine output; returns the stored rejects."""
    path = scratch_path(spark, "line_rejects")
    _rejects(lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def external_flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight records read through an external catalog table declared
    over their storage location."""
    return register_external_table(spark, "flight_records_external", _path(data_dir, "flight_records"))


def records_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records as headerless text lines, written and read back."""
    path = write_text(_records_to_lines(records(spark, data_dir)), scratch_path(spark, "record_lines"))
    return spark.read.text(path)


# Row-level operators --------------------------------------------------------


def late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with a ``late`` flag."""
    return records(spark, data_dir).select(*FLIGHT_COLUMNS, is_late().alias("late"))


def departure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its departure-delay band, or null."""
    return records(spark, data_dir).select(*FLIGHT_COLUMNS, departure_band().alias("band"))


def valid_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled records with a usable cause code."""
    return bands.valid_cancellations(records(spark, data_dir))


# Scaling --------------------------------------------------------------------


def _scaled(spark: SparkSession, data_dir: str, pct: int) -> DataFrame:
    check_percentage(pct)
    return jobs.scale_job(spark, _path(data_dir, "flights_raw"), scratch_path(spark, "samples"), pct)


def scale_flights_200(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaling job at 200 percent: every cleaned row twice, stored."""
    return _scaled(spark, data_dir, 200)


def sample_flights_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaling job at 30 percent: a seeded Bernoulli sample, stored."""
    return _scaled(spark, data_dir, 30)


def replicate_flights_300(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaling job at 300 percent: every cleaned row three times, stored."""
    return _scaled(spark, data_dir, 300)


# Carrier report -------------------------------------------------------------


def carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report from the headerless flight lines read by position."""
    return carriers.carrier_report(_parse(lines(spark, data_dir)))


def carrier_report_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report from typed records in columnar storage."""
    return carriers.carrier_report(records(spark, data_dir))


def carrier_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report from the flight lines, rendered as labelled text
    lines, written and read back, in carrier then origin order."""
    report = carriers.carrier_report(_parse(lines(spark, data_dir)))
    ordered = _carrier_lines(report.orderBy("op_unique_carrier", "origin"))
    path = write_text(ordered, scratch_path(spark, "carrier_lines"), "line")
    back = spark.read.text(path)
    key = F.split(F.col("value"), "\t", 3)
    return back.orderBy(F.get(key, 0), F.get(key, 1)).select(F.col("value").alias("line"))


def carrier_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten carrier-report rows by carrier and origin."""
    return _carrier_preview(carrier_report(spark, data_dir))


def raw_carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: strict cleaning, headerless text storage, carrier report
    read back from that text, written as labelled lines."""
    return jobs.raw_carrier_report_job(
        spark, _path(data_dir, "flights_raw"), scratch_path(spark, "raw_carrier"), scratch_path(spark, "carrier_lines")
    )


def raw_carrier_report_keep_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier report over the raw flights cleaned with keep_cancelled,
    so the cancellation rate reflects the cancelled flights."""
    return carriers.carrier_report(clean(raw_rows(spark, data_dir), "keep_cancelled"))


def replicated_carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress workload: the carrier report over the cleaned raw flights,
    every row twice."""
    return carriers.carrier_report(replicate_flights(clean(raw_rows(spark, data_dir), "strict"), 2))


def sampled_carrier_report(spark: SparkSession, data_dir: str, pct: int = 10) -> DataFrame:
    """Timing workload: the carrier report over a seeded sample of the
    cleaned raw flights."""
    return carriers.carrier_report(sample_flights(clean(raw_rows(spark, data_dir), "strict"), pct))


# Band report ----------------------------------------------------------------


def band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-band statistics per origin and month."""
    return bands.band_stats(records(spark, data_dir))


def top_cancel_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent usable cancellation cause per origin and month."""
    return bands.top_cancel_cause(records(spark, data_dir))


def cause_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable cancellations per origin, month and code."""
    return bands.cause_counts(records(spark, data_dir))


def cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause counts ranked within each origin and month."""
    return bands.cause_ranking(records(spark, data_dir))


def band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-scan band report through a named view, also written as one
    tab-separated file with a header."""
    return jobs.band_report_job(spark, _path(data_dir, "flight_records"), scratch_path(spark, "band_report"))


def band_report_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band report with separately ranked causes, through an external
    catalog table, also written with the upper-case header."""
    return jobs.band_report_ranked_job(
        spark, _path(data_dir, "flight_records"), scratch_path(spark, "band_report_ranked")
    )


def band_report_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the written band-report file, header first."""
    out = scratch_path(spark, "band_report")
    jobs.band_report_job(spark, _path(data_dir, "flight_records"), out)
    return read_numbered_lines(spark, out)


def band_report_ranked_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the written ranked-cause band-report file, header first."""
    out = scratch_path(spark, "band_report_ranked")
    jobs.band_report_ranked_job(spark, _path(data_dir, "flight_records"), out)
    return read_numbered_lines(spark, out)


def band_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten band-report rows by origin and month."""
    return _band_preview(bands.band_report(records(spark, data_dir)))


def band_report_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band report from the headerless flight lines read by position."""
    return bands.band_report(_parse(lines(spark, data_dir)))


def raw_band_report(spark: SparkSession, data_dir: str, policy: str = "strict") -> DataFrame:
    """End to end: clean the raw export under ``policy``, store it as Parquet,
    and write the band report as one tab-separated file."""
    return jobs.raw_band_report_job(
        spark,
        _path(data_dir, "flights_raw"),
        scratch_path(spark, "raw_band"),
        scratch_path(spark, "band_report"),
        policy,
    )


def raw_band_report_keep_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end under the keep_cancelled policy, so that cancellation
    causes reach the report."""
    return raw_band_report(spark, data_dir, "keep_cancelled")


def replicated_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress workload: the band report over the cleaned raw flights, every
    row three times."""
    return bands.band_report(replicate_flights(clean(raw_rows(spark, data_dir), "strict"), 3))


def sampled_band_report(spark: SparkSession, data_dir: str, pct: int = 10) -> DataFrame:
    """Timing workload: the band report over a seeded sample of the cleaned
    raw flights."""
    return bands.band_report(sample_flights(clean(raw_rows(spark, data_dir), "strict"), pct))
