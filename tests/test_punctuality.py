"""The punctuality queries against DuckDB statements, on regular and odd data."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, duckdb_rows
from tarmac.plans import punctuality as p
from tarmac.plans import punctuality_sql as sql

CASES = {
    "carrier_report_by_year": (p.carrier_report_by_year, sql.CARRIER_REPORT_BY_YEAR),
    "delay_causes_by_airport": (p.delay_causes_by_airport, sql.DELAY_CAUSES_BY_AIRPORT),
    "load_lag_report": (p.load_lag_report, sql.LOAD_LAG_REPORT),
    "current_flights": (p.current_flights, sql.CURRENT_FLIGHTS),
    "missed_connections": (p.missed_connections, sql.MISSED_CONNECTIONS),
    "delay_propagation": (p.delay_propagation, sql.DELAY_PROPAGATION),
    "route_carrier_ranking": (p.route_carrier_ranking, sql.ROUTE_CARRIER_RANKING),
    "delay_by_departure_hour": (p.delay_by_departure_hour, sql.DELAY_BY_DEPARTURE_HOUR),
    "cleaning_loss_report": (p.cleaning_loss_report, sql.CLEANING_LOSS_REPORT),
}


def _rounded(rows):
    """Sums of doubles differ in their last bits with the order of addition; times are UTC in both."""

    def plain(v):
        if isinstance(v, datetime):
            return v.replace(tzinfo=None)
        return round(v, 6) if isinstance(v, float) else v

    return [tuple(plain(v) for v in r) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, data_root, name, folder):
    fn, statement = CASES[name]
    assert_same_bag(_rounded(fn(spark, f"{data_root}/{folder}").collect()), _rounded(duckdb_rows(f"{data_root}/{folder}", statement)))


def test_only_rows_equal_in_every_column_count_once(spark, scratch_dir, capsys):
    columns = "fl_date string, op_unique_carrier string, tail_num string, origin string, dest string, crs_dep_time int, crs_arr_time int, dep_delay double, arr_delay double, cancelled int, diverted int, origin_city_name string, taxi_out double, distance double, loaded_at timestamp"
    loaded = datetime(2024, 5, 2)
    first = ("2024-05-01", "X1", "T1", "A", "B", 800, 900, 0.0, 10.0, 0, 0, "Aton", 5.0, None, loaded)
    second = ("2024-05-01", "X1", "T1", "B", "C", 1000, 1100, 0.0, 10.0, 0, 0, "Beton", 5.0, None, loaded)
    # Two flights lead to B: one repeats, the other was loaded a microsecond later.
    rows = [first, first, (*first[:-1], loaded + timedelta(microseconds=1))]
    # Three leave it: one repeats with a negative zero, the others have their null or their name elsewhere.
    rows += [second, (*second[:7], -0.0, *second[8:]), (*second[:12], None, 5.0, loaded), (*second[:11], None, *second[12:])]
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{scratch_dir}/flights_raw.parquet")
    met, carried = p.missed_connections(spark, scratch_dir), p.delay_propagation(spark, scratch_dir)
    assert [tuple(r) for r in met.collect()] == [("B", "X1", 6, 0, 0.0)]
    assert [tuple(r) for r in carried.collect()] == [("X1", 3, 0, 0.0, 0, 0, 0.0)]
    # Tasks that gather or exchange whole rows need memory for all of their columns.
    capsys.readouterr()
    met.explain()
    carried.explain()
    gathering = [line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line or "Exchange" in line or "Sort" in line]
    assert gathering and not [line for line in gathering if "origin_city_name" in line]


def test_forecast_beats_the_mean(spark, data_root):
    out = p.arrival_delay_forecast(spark, f"{data_root}/sf0.01")
    raw = spark.read.parquet(f"{data_root}/sf0.01/flights_raw.parquet").where("cancelled = 0 and arr_delay is not null")
    mean = raw.where(F.col("fl_date") < p.FORECAST_FROM).agg(F.avg("arr_delay")).first()[0]
    error = lambda guess: F.avg((F.col("arr_delay") - guess) ** 2)
    ours, plain, n, known = out.agg(error(F.col("predicted_arr_delay")), error(F.lit(mean)), F.count("*"), F.count("predicted_arr_delay")).first()
    assert n == known > 0 and ours <= 0.6 * plain
