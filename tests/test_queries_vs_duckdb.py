"""Every named query against an independent DuckDB statement of its result,
on the regular and the deliberately odd data (nulls, repeats, bad lines)."""

from __future__ import annotations

import pytest

from conftest import assert_same_bag, duckdb_rows
from tarmac.plans import duckdb_sql as sql
from tarmac.plans import queries as q

CASES = {
    "raw_flight_columns": (q.raw_flight_columns, sql.RAW_FLIGHT_COLUMNS),
    "clean_flights": (q.clean_flights, sql.CLEAN_FLIGHTS),
    "clean_flights_keep_cancelled": (q.clean_flights_keep_cancelled, sql.CLEAN_FLIGHTS_KEEP_CANCELLED),
    "clean_csv_round_trip": (q.clean_csv_round_trip, sql.CLEAN_CSV_ROUND_TRIP),
    "parse_flight_lines": (q.parse_flight_lines, sql.PARSE_FLIGHT_LINES),
    "flight_line_rejects": (q.flight_line_rejects, sql.FLIGHT_LINE_REJECTS),
    "external_flights_table": (q.external_flights_table, sql.EXTERNAL_FLIGHTS_TABLE),
    "records_to_lines": (q.records_to_lines, sql.RECORDS_TO_LINES),
    "late_flights": (q.late_flights, sql.LATE_FLIGHTS),
    "departure_bands": (q.departure_bands, sql.DEPARTURE_BANDS),
    "valid_cancellations": (q.valid_cancellations, sql.VALID_CANCELLATIONS),
    "scale_flights_200": (q.scale_flights_200, sql.SCALED_FLIGHTS_200),
    "replicate_flights_300": (q.replicate_flights_300, sql.REPLICATED_FLIGHTS),
    "carrier_report": (q.carrier_report, sql.CARRIER_REPORT),
    "carrier_report_typed": (q.carrier_report_typed, sql.CARRIER_REPORT_TYPED),
    "carrier_report_lines": (q.carrier_report_lines, sql.CARRIER_REPORT_LINES),
    "carrier_preview": (q.carrier_preview, sql.CARRIER_PREVIEW),
    "raw_carrier_report": (q.raw_carrier_report, sql.RAW_CARRIER_REPORT),
    "replicated_carrier_report": (q.replicated_carrier_report, sql.REPLICATED_CARRIER_REPORT),
    "band_stats": (q.band_stats, sql.BAND_STATS),
    "top_cancel_cause": (q.top_cancel_cause, sql.TOP_CANCEL_CAUSE),
    "cause_counts": (q.cause_counts, sql.CAUSE_COUNTS),
    "cause_ranking": (q.cause_ranking, sql.CAUSE_RANKING),
    "band_report": (q.band_report, sql.BAND_REPORT),
    "band_report_ranked": (q.band_report_ranked, sql.BAND_REPORT),
    "band_report_tsv": (q.band_report_tsv, sql.BAND_REPORT_TSV),
    "band_report_ranked_tsv": (q.band_report_ranked_tsv, sql.BAND_REPORT_RANKED_TSV),
    "band_preview": (q.band_preview, sql.BAND_PREVIEW),
    "band_report_from_lines": (q.band_report_from_lines, sql.BAND_REPORT_FROM_LINES),
    "raw_band_report": (q.raw_band_report, sql.RAW_BAND_REPORT),
    "raw_band_report_keep_cancelled": (q.raw_band_report_keep_cancelled, sql.RAW_BAND_REPORT_KEEP_CANCELLED),
    "raw_carrier_report_keep_cancelled": (q.raw_carrier_report_keep_cancelled, sql.RAW_CARRIER_REPORT_KEEP_CANCELLED),
    "replicated_band_report": (q.replicated_band_report, sql.REPLICATED_BAND_REPORT),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, data_root, name, folder):
    fn, statement = CASES[name]
    data_dir = f"{data_root}/{folder}"
    actual = fn(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, statement)
    assert_same_bag(actual, expected)
