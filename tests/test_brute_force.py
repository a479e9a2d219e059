"""Both reports against plain-Python computations over a seeded random
table full of odd values: null keys, flags other than 0 and 1, empty and
blank codes, band-edge delays, ties between causes and repeated rows."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from math import floor

import pytest

from tarmac.operators.bands import band_report, band_report_ranked
from tarmac.operators.carriers import carrier_report
from tarmac.schema import FLIGHT_SCHEMA


def _rows(seed: int, n: int):
    """Made-up flight rows for the test, drawn from small pools of values."""
    rnd = random.Random(seed)
    delays = [None, -20.0, -1.0, 0.0, 1.0, 14.0, 15.0, 16.0, 59.0, 60.0, 61.0, 120.0, 300.0]
    rows = []
    for i in range(n):
        cancelled = rnd.choice([0, 0, 0, 0, 1, 1, 2])
        rows.append(
            (
                rnd.choice([None, 1, 2, 3, 12]),
                rnd.choice(["AA", "aa", "B6", None]),
                i,
                rnd.choice(["A1B", "C2D", "E3F", None]),
                "X9Y",
                rnd.choice(delays),
                rnd.choice(delays),
                cancelled,
                rnd.choice([None, "", " ", "A", "B", "C", "D"]),
            )
        )
    rows += rows[: n // 20]
    return rows


def _half_up(q: Fraction) -> float:
    return floor(q * 100 + Fraction(1, 2)) / 100 if q >= 0 else -floor(-q * 100 + Fraction(1, 2)) / 100


def _expected_bands(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[3], r[0])].append(r)
    out = {}
    for key, rs in groups.items():
        cells = []
        for band in ("low", "medium", "high"):
            def member(r):
                d = r[5]
                if r[7] != 0 or d is None:
                    return False
                return d < 15 if band == "low" else (15 <= d <= 60 if band == "medium" else d > 60)

            m = [r for r in rs if member(r)]
            dep = [r[5] for r in m if r[5] > 0]
            arr = [r[6] for r in m if r[6] is not None and r[6] > 0]
            mean = lambda xs: _half_up(Fraction(int(sum(xs)), len(xs))) if xs else 0.0
            cells += [len(m), mean(dep), mean(arr)]
        counts = defaultdict(int)
        for r in rs:
            if r[7] == 1 and r[8] not in (None, ""):
                counts[r[8]] += 1
        top = min(counts, key=lambda c: (-counts[c], c)) if counts else "N/A"
        out[key] = (*cells, top)
    return out


def _expected_carriers(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1], r[3])].append(r)
    out = {}
    for key, rs in groups.items():
        late = [r[6] for r in rs if r[7] != 1 and r[6] is not None and r[6] > 0]
        cancelled = sum(1 for r in rs if r[7] == 1)
        months = sorted({r[0] for r in rs if r[0] is not None})
        out[key] = (
            len(rs),
            len(late),
            min(late) if late else 0.0,
            max(late) if late else 0.0,
            sum(late) / len(late) if late else 0.0,
            cancelled / len(rs) * 100,
            months,
        )
    return out


@pytest.mark.parametrize("seed", [3, 17])
def test_band_report_matches_brute_force(spark, seed):
    rows = _rows(seed, 3000)
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA).repartition(5)
    expected = _expected_bands(rows)
    for report in (band_report, band_report_ranked):
        got = {(r[0], r[1]): tuple(r[2:]) for r in report(df).collect()}
        assert got == expected


@pytest.mark.parametrize("seed", [5, 23])
def test_carrier_report_matches_brute_force(spark, seed):
    rows = _rows(seed, 3000)
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA).repartition(7)
    got = {(r[0], r[1]): tuple(r[2:]) for r in carrier_report(df).collect()}
    assert got == _expected_carriers(rows)


@pytest.mark.parametrize("pct", [10, 50, 100])
def test_sampled_reports_match_brute_force_over_their_sample(spark, data_root, pct):
    from tarmac.operators.cleaning import clean
    from tarmac.operators.scaling import sample_flights
    from tarmac.plans import queries as q

    data_dir = f"{data_root}/sf0.01"
    sample = [tuple(r) for r in sample_flights(clean(q.raw_rows(spark, data_dir), "strict"), pct).collect()]
    bands = {(r[0], r[1]): tuple(r[2:]) for r in q.sampled_band_report(spark, data_dir, pct).collect()}
    assert bands == _expected_bands(sample)
    carriers = {(r[0], r[1]): tuple(r[2:]) for r in q.sampled_carrier_report(spark, data_dir, pct).collect()}
    assert carriers == _expected_carriers(sample)
