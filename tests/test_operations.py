"""The operations queries against DuckDB statements and plain Python, on regular and odd data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from conftest import assert_same_bag, duckdb_rows
from tarmac.operators.bands import band_report
from tarmac.operators.timetable import CHANGE_MINUTES, earliest_arrivals
from tarmac.plans import operations as o
from tarmac.plans import operations_sql as sql
from tarmac.plans import spark_sql
from tarmac.sources.records import query_named, read_records
from test_punctuality import _rounded

CASES = {
    "punctuality_totals": (o.punctuality_totals, sql.PUNCTUALITY_TOTALS),
    "aircraft_on_ground": (o.aircraft_on_ground, sql.AIRCRAFT_ON_GROUND),
    "turnaround_time_report": (o.turnaround_time_report, sql.TURNAROUND_TIME_REPORT),
    "delay_origins": (o.delay_origins, sql.DELAY_ORIGINS),
    "export_changes": (o.export_changes, sql.EXPORT_CHANGES),
    "repeated_delivery_report": (o.repeated_delivery_report, sql.REPEATED_DELIVERY_REPORT),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, data_root, name, folder):
    fn, statement = CASES[name]
    expected = _rounded(duckdb_rows(f"{data_root}/{folder}", statement))
    assert expected
    assert_same_bag(_rounded(fn(spark, f"{data_root}/{folder}").collect()), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_band_report_in_sql_equals_the_dataframe_plan(spark, data_root, folder):
    flights = read_records(spark, f"{data_root}/{folder}/flight_records.parquet")
    report, plan = query_named(flights, "any_name", spark_sql.BAND_REPORT), band_report(flights)
    assert report.dtypes == plan.dtypes
    assert_same_bag(report.collect(), plan.collect())
    assert spark.sql("SELECT count(*) FROM any_name").first()[0] == flights.count()


def _soonest(flights: list[tuple], start: str, moment: datetime) -> dict[str, datetime]:
    """Tries every flight from every airport reached so far until nothing improves."""
    at = {start: moment}
    while True:
        before = dict(at)
        for origin, dest, leaves, lands in flights:
            wait = timedelta(minutes=0 if origin == start else CHANGE_MINUTES)
            if origin in at and leaves >= at[origin] + wait and lands < at.get(dest, datetime.max):
                at[dest] = lands
        if at == before:
            del at[start]
            return at


def test_earliest_arrivals_against_plain_python(spark):
    """Made-up timetables, one with a long way round that is the only way."""
    pick = random.Random(8)
    chain = [(f"c{k}", f"c{k + 1}", datetime(2024, 7, 1) + timedelta(hours=2 * k), datetime(2024, 7, 1, 1, 30) + timedelta(hours=2 * k)) for k in range(11)]
    some = []
    for _ in range(150):
        leaves = datetime(2024, 6, 30) + timedelta(minutes=pick.randrange(4 * 1440))
        some.append((pick.choice("ABCDEFGH"), pick.choice("ABCDEFGHI"), leaves, leaves + timedelta(minutes=pick.randrange(20, 900))))
    clock = lambda t: t.hour * 100 + t.minute
    for flights, start in ((chain, "c0"), (some, "A"), ([*some, *some], "I"), (some[:10], "nowhere")):
        rows = [(o, d, str(a.date()), clock(a), clock(b)) for o, d, a, b in flights] + [(None, "A", "2024-07-01", 0, 1), ("A", None, "2024-07-01", 0, 1)]
        table = spark.createDataFrame(rows, "origin string, dest string, fl_date string, crs_dep_time int, crs_arr_time int")
        got = {r.airport: (r.arrival_date, r.arrival_time) for r in earliest_arrivals(table, start, datetime(2024, 7, 1)).collect()}
        assert got == {k: (t.date(), clock(t)) for k, t in _soonest(flights, start, datetime(2024, 7, 1)).items()}


def test_earliest_arrivals_of_the_export(spark, data_root):
    out = o.earliest_arrivals(spark, f"{data_root}/sf0.01").collect()
    assert len(out) == len({r.airport for r in out}) > 10
    assert min(r.arrival_date for r in out) >= date(2024, 7, 1)
