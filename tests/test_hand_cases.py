"""Hand-computed cases: band edges, empty bands, ties, all-cancelled groups,
empty codes, dirty text lines and the two rounding rules."""

from __future__ import annotations

import pytest

from tarmac.operators.bands import band_report, band_report_ranked, band_stats, cause_ranking
from tarmac.operators.carriers import carrier_report
from tarmac.operators.cleaning import clean
from tarmac.schema import FLIGHT_SCHEMA
from tarmac.sinks.render import carrier_report_lines, records_to_lines
from tarmac.sources.lines import flight_line_rejects, parse_flight_lines
from tarmac.sources.records import register_view

# Seventeen made-up flights for the test; the flight number doubles as the
# row number. Row 15 has an empty cause code, row 16 a missing origin, row 10
# a missing arrival delay.
ROWS = [
    (1, "AA", 1, "JFK", "LAX", -5.0, -10.0, 0, None),
    (1, "AA", 2, "JFK", "LAX", 0.0, 4.0, 0, None),
    (1, "AA", 3, "JFK", "LAX", 14.0, 0.0, 0, None),
    (1, "AA", 4, "JFK", "SFO", 15.0, 20.0, 0, None),
    (1, "AA", 5, "JFK", "SFO", 60.0, -1.0, 0, None),
    (1, "AA", 6, "JFK", "SFO", 61.0, 70.0, 0, None),
    (1, "AA", 7, "JFK", "LAX", 90.0, 100.0, 1, "A"),
    (1, "AA", 8, "JFK", "LAX", None, None, 1, "B"),
    (1, "AA", 9, "JFK", "LAX", None, None, 1, "B"),
    (10, "AA", 10, "JFK", "LAX", 5.0, None, 0, None),
    (2, "AA", 11, "JFK", "LAX", 3.0, 2.0, 0, None),
    (2, "DL", 12, "ATL", "JFK", None, None, 1, "C"),
    (2, "DL", 13, "ATL", "JFK", None, None, 1, "A"),
    (3, "DL", 14, "ATL", "JFK", -2.0, -8.0, 0, None),
    (4, "DL", 15, "ATL", "JFK", None, None, 1, ""),
    (1, "DL", 16, None, "JFK", 1.0, 1.0, 0, None),
    (10, "AA", 17, "JFK", "LAX", 20.0, 30.0, 0, None),
]


@pytest.fixture(scope="module")
def flights(spark):
    return spark.createDataFrame(ROWS, FLIGHT_SCHEMA)


def _fl(df):
    return sorted(r.op_carrier_fl_num for r in df.collect())


def test_clean_policies(flights):
    assert _fl(clean(flights, "strict")) == [1, 2, 3, 4, 5, 6, 7, 11, 14, 17]
    assert _fl(clean(flights, "keep_cancelled")) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 15, 17]


def test_clean_rejects_unknown_policy(flights):
    with pytest.raises(ValueError):
        clean(flights, "lenient")


def _carrier_rows(df):
    return {
        (r.op_unique_carrier, r.origin): (
            r.flights, r.delayed_flights, r.min_delay, r.max_delay, round(r.avg_delay, 2),
            round(r.cancel_rate_pct, 2), r.months,
        )
        for r in carrier_report(df).collect()
    }


def test_carrier_report_strict(flights):
    assert _carrier_rows(clean(flights, "strict")) == {
        ("AA", "JFK"): (9, 5, 2.0, 70.0, 25.2, 11.11, [1, 2, 10]),
        ("DL", "ATL"): (1, 0, 0.0, 0.0, 0.0, 0.0, [3]),
    }


def test_carrier_report_keep_cancelled(flights):
    assert _carrier_rows(clean(flights, "keep_cancelled")) == {
        ("AA", "JFK"): (11, 5, 2.0, 70.0, 25.2, 27.27, [1, 2, 10]),
        ("DL", "ATL"): (4, 0, 0.0, 0.0, 0.0, 75.0, [2, 3, 4]),
    }


KEEP_CANCELLED_BANDS = {
    ("ATL", 2): ((0, 0.0, 0.0), (0, 0.0, 0.0), (0, 0.0, 0.0), "A"),
    ("ATL", 3): ((1, 0.0, 0.0), (0, 0.0, 0.0), (0, 0.0, 0.0), "N/A"),
    ("ATL", 4): ((0, 0.0, 0.0), (0, 0.0, 0.0), (0, 0.0, 0.0), "N/A"),
    ("JFK", 1): ((3, 14.0, 4.0), (2, 37.5, 20.0), (1, 61.0, 70.0), "B"),
    ("JFK", 2): ((1, 3.0, 2.0), (0, 0.0, 0.0), (0, 0.0, 0.0), "N/A"),
    ("JFK", 10): ((0, 0.0, 0.0), (1, 20.0, 30.0), (0, 0.0, 0.0), "N/A"),
}


def _band_rows(report):
    return {
        (r.origin, r.month): (
            (r.flights_low, r.avg_dep_low, r.avg_arr_low),
            (r.flights_medium, r.avg_dep_medium, r.avg_arr_medium),
            (r.flights_high, r.avg_dep_high, r.avg_arr_high),
            r.top_cancel_cause,
        )
        for r in report.collect()
    }


def test_band_report_keep_cancelled(flights):
    kept = clean(flights, "keep_cancelled")
    assert _band_rows(band_report(kept)) == KEEP_CANCELLED_BANDS
    assert _band_rows(band_report_ranked(kept)) == KEEP_CANCELLED_BANDS


def test_band_report_over_view(spark, flights):
    register_view(clean(flights, "keep_cancelled"), "hand_flights")
    assert _band_rows(band_report(spark.table("hand_flights"))) == KEEP_CANCELLED_BANDS


def test_band_report_strict(flights):
    rows = _band_rows(band_report(clean(flights, "strict")))
    assert ("ATL", 2) not in rows and ("ATL", 4) not in rows
    assert rows[("JFK", 1)][3] == "A"


def test_all_rows_band_report_keeps_null_origin_group(flights):
    rows = _band_rows(band_report(flights))
    assert rows[(None, 1)] == ((1, 1.0, 1.0), (0, 0.0, 0.0), (0, 0.0, 0.0), "N/A")
    assert rows[("JFK", 10)][0] == (1, 5.0, 0.0)
    assert _band_rows(band_report_ranked(flights)) == rows


def test_band_stats_columns(flights):
    assert band_stats(flights).columns == [
        "origin", "month", "flights_low", "avg_dep_low", "avg_arr_low", "flights_medium", "avg_dep_medium",
        "avg_arr_medium", "flights_high", "avg_dep_high", "avg_arr_high",
    ]


def test_cause_ranking_ties_go_to_smallest_code(spark):
    rows = [(5, "AA", i, "X1Y", "Z", None, None, 1, code) for i, code in enumerate(["B", "A", "B", "A", "C", " "])]
    ranked = {(r.cancellation_code, r.flights, r.rank) for r in cause_ranking(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()}
    assert ranked == {("A", 2, 1), ("B", 2, 2), (" ", 1, 3), ("C", 1, 4)}


def test_flag_two_is_operated_for_carriers_but_in_no_band(spark):
    rows = [(1, "AA", 1, "JFK", "LAX", 20.0, 9.0, 2, None)]
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    c = carrier_report(df).first()
    assert (c.flights, c.delayed_flights, c.cancel_rate_pct) == (1, 1, 0.0)
    b = band_report(df).first()
    assert (b.flights_low, b.flights_medium, b.flights_high) == (0, 0, 0)


# Made-up lines for the positional reader, malformed on purpose; the
# repeated line must count twice.
LINES = [
    ("",),
    ("   \t ",),
    ("1,AA,1,JFK,LAX,5,9,0",),
    ("1,AA,1,JFK,LAX,5,9,0,",),
    ("1, AA ,1, JFK ,LAX,5, 9 ,0,,extra",),
    ("1,AA,1,JFK,LAX,5,abc,0,",),
    ("1,AA,1,JFK,LAX,5,nan,0,",),
    ("1,AA,1,JFK,LAX,5,9,2,",),
    (",AA,1,JFK,LAX,5,9,0,",),
    ("1,AA,1,JFK,LAX,5,9,x,",),
    ("13x,AA,1,JFK,LAX,5,9,0,",),
    ("\t 1\t,AA,1,JFK,LAX,5,9,0,B \t",),
    ("1,AA,1,JFK,LAX,5,9,0,",),
]


def test_line_rejects_and_parse_account_for_every_line(spark):
    lines = spark.createDataFrame(LINES, "value string")
    rejects = sorted((r.value, r.reason) for r in flight_line_rejects(lines).collect())
    assert rejects == sorted(
        [
            ("", "blank"),
            ("   \t ", "blank"),
            ("1,AA,1,JFK,LAX,5,9,0", "short"),
            (",AA,1,JFK,LAX,5,9,0,", "bad_month"),
            ("13x,AA,1,JFK,LAX,5,9,0,", "bad_month"),
            ("1,AA,1,JFK,LAX,5,9,x,", "bad_flag"),
        ]
    )
    parsed = parse_flight_lines(lines).collect()
    assert len(parsed) + len(rejects) == len(LINES)
    arr = sorted((r.arr_delay is None, r.arr_delay, r.cancelled) for r in parsed)
    assert [a[1] for a in arr if not a[0]] == [9.0] * 5
    assert sum(1 for a in arr if a[0]) == 2
    last = [r for r in parsed if r.cancellation_code is not None]
    assert [(r.month, r.cancellation_code) for r in last] == [(1, "B")]


def test_carrier_report_from_lines(spark):
    lines = spark.createDataFrame(LINES, "value string")
    r = carrier_report(parse_flight_lines(lines)).first()
    assert (r.op_unique_carrier, r.origin, r.flights, r.delayed_flights) == ("AA", "JFK", 7, 5)
    assert (r.min_delay, r.max_delay, r.avg_delay, r.cancel_rate_pct, r.months) == (9.0, 9.0, 9.0, 0.0, [1])


def test_rounding_rules(spark):
    # Eight low-band departures whose positive delays sum to 9 (mean 1.125),
    # and eight late arrivals whose delays sum to 9.
    rows = [(1, "AA", i, "JFK", "LAX", 2.0 if i == 0 else 1.0, 2.0 if i == 0 else 1.0, 0, None) for i in range(8)]
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    b = band_report(df).first()
    assert b.avg_dep_low == 1.13 and b.avg_arr_low == 1.13
    line = carrier_report_lines(carrier_report(df)).first().line
    assert line == "AA\tJFK\tVoliTotali:8\tVoliInRitardo:8\tDelayMin:1.0\tDelayMax:2.0\tDelayAvg:1.12\tTassoCanc:0.00%\tMesi:[1]"


@pytest.mark.parametrize(
    "total,count,half_up,text",
    [(9, 8, 1.13, "1.12"), (41, 40, 1.03, "1.02"), (107, 40, 2.68, "2.67"), (23, 40, 0.58, "0.57")],
)
def test_rounding_table(spark, total, count, half_up, text):
    from pyspark.sql import functions as F

    from tarmac.functions.text import round_half_up, two_decimals

    x = F.lit(float(total)) / F.lit(float(count))
    r = spark.range(1).select(round_half_up(x).alias("r"), two_decimals(x).alias("t")).first()
    assert (r.r, r.t) == (half_up, text)


def test_carrier_line_with_no_late_flight(spark):
    rows = [(3, "DL", 14, "ATL", "JFK", -2.0, -8.0, 0, None), (4, "DL", 15, "ATL", "JFK", None, None, 1, "")]
    line = carrier_report_lines(carrier_report(spark.createDataFrame(rows, FLIGHT_SCHEMA))).first().line
    assert line == "DL\tATL\tVoliTotali:2\tVoliInRitardo:0\tDelayMin:0\tDelayMax:0\tDelayAvg:0.00\tTassoCanc:50.00%\tMesi:[3,4]"


def test_records_to_lines_round_trip(spark, flights):
    lines = records_to_lines(flights)
    texts = sorted(r.value for r in lines.collect())
    assert "1,AA,1,JFK,LAX,-5.0,-10.0,0," in texts
    assert "4,DL,15,ATL,JFK,,,1," in texts
    back = parse_flight_lines(lines).collect()
    expected = [tuple(None if (i == 8 and v == "") else v for i, v in enumerate(r)) for r in ROWS]
    assert sorted(map(tuple, back), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "value,text",
    [
        (12.0, "12.0"), (-5.0, "-5.0"), (16.1, "16.1"), (0.0, "0.0"), (-0.0, "-0.0"), (234.03, "234.03"),
        (1e7, "10000000.0"), (123456789.25, "123456789.25"), (-2.5e10, "-25000000000.0"),
        (1e22, "10000000000000000000000.0"), (0.001, "0.001"), (1.5e-5, "0.000015"), (-1.25e-4, "-0.000125"),
    ],
)
def test_decimal_text(spark, value, text):
    from pyspark.sql import functions as F

    from tarmac.functions.text import decimal_text

    assert spark.range(1).select(decimal_text(F.lit(value)).alias("t")).first().t == text


def test_line_edges_other_white_space_and_huge_integers(spark):
    # Made-up lines for the test: edge white space beyond spaces and tabs, an
    # integer too large for the month column, and a carriage return inside
    # the flag field, which is not trimmed there.
    lines = spark.createDataFrame(
        [
            (" \r 7,AA,1,JFK,LAX,5,9,0,C ",),
            ("99999999999,AA,1,JFK,LAX,5,9,0,",),
            ("1,AA,1,JFK,LAX,5,9,0\r,X",),
            ("2,AA,1,JFK,LAX,5,9,1,D, ",),
        ],
        "value string",
    )
    parsed = sorted(((r.month, r.cancelled, r.cancellation_code) for r in parse_flight_lines(lines).collect()), key=repr)
    assert parsed == sorted([(7, 0, "C"), (None, 0, None), (2, 1, "D")], key=repr)
    rejects = [(r.value, r.reason) for r in flight_line_rejects(lines).collect()]
    assert rejects == [("1,AA,1,JFK,LAX,5,9,0\r,X", "bad_flag")]


def test_numbers_do_not_accept_a_trailing_line_break(spark):
    from pyspark.sql import functions as F

    from tarmac.functions.text import parse_finite_double, parse_int

    # Made-up field values for the test.
    values = spark.createDataFrame([("12\r",), ("12\n",), ("12",), ("1.5\r",), ("1.5",)], "v string")
    got = values.select("v", parse_int(F.col("v")).alias("i"), parse_finite_double(F.col("v")).alias("d")).collect()
    assert {r.v: (r.i, r.d) for r in got} == {
        "12\r": (None, None), "12\n": (None, None), "12": (12, 12.0), "1.5\r": (None, None), "1.5": (None, 1.5),
    }
