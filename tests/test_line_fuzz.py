"""The positional reader against a direct Python reading of its rules, on
seeded random lines full of edge cases."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tarmac.sources.lines import flight_line_rejects, parse_flight_lines

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _int(text: str):
    if not _INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def _num(text: str):
    if not _DEC.fullmatch(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def expected(line: str):
    """('row', fields) for a kept line, ('reject', reason) otherwise."""
    s = line.strip()
    if s == "":
        return ("reject", "blank")
    f = s.split(",")
    if len(f) < 9:
        return ("reject", "short")
    t = [x.strip(" \t") for x in f[:9]]
    if not _INT.fullmatch(t[0]):
        return ("reject", "bad_month")
    if not _INT.fullmatch(t[7]):
        return ("reject", "bad_flag")
    text = lambda x: x if x != "" else None
    return ("row", (_int(t[0]), text(t[1]), _int(t[2]), text(t[3]), text(t[4]), _num(t[5]), _num(t[6]), _int(t[7]), text(t[8])))


def _field(rnd: random.Random, numeric: bool = False) -> str:
    pads = ["", " ", "\t", " \t ", "\r", " "]
    if numeric and rnd.random() < 0.8:
        return rnd.choice(["", "", " ", "\t"]) + rnd.choice(["1", "-3", "+7", "12", "007", "99999999999"]) + rnd.choice(["", " "])
    core = rnd.choice(
        ["", "0", "1", "-3", "+7", "12", "007", "99999999999", "2.5", "-0.0", ".5", "1e3", "1e400", "nan", "abc", "n/a",
         "AA", "aa", " x y ", "A"]
    )
    return rnd.choice(pads) + core + rnd.choice(pads)


def _lines(seed: int, n: int) -> list[str]:
    # Made-up lines for the test.
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        k = rnd.choice([0, 1, 7, 8, 9, 9, 9, 10, 12])
        body = ",".join(_field(rnd, numeric=i in (0, 7)) for i in range(k))
        edge = rnd.choice(["", "", " ", "\t", "　", "  "])
        out.append(edge + body + rnd.choice(["", "", " ", " ", "\x0b"]))
    return out


def test_reader_matches_rules_on_random_lines(spark):
    lines = _lines(29, 4000)
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(4)
    want = [(v, expected(v)) for v in lines]
    rows = Counter(e[1] for _, e in want if e[0] == "row")
    rejects = Counter((v, e[1]) for v, e in want if e[0] == "reject")
    assert Counter(tuple(r) for r in parse_flight_lines(df).collect()) == rows
    assert Counter((r.value, r.reason) for r in flight_line_rejects(df).collect()) == rejects
    assert sum(rows.values()) > 200 and len(rejects) > 200
