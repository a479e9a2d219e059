"""Secrets in texts: known shapes, and strings too random to be words.

Three shapes are found by pattern: assignments to names such as ``password``,
cloud access keys, and long hexadecimal numbers. Other secrets show by their
randomness. Each long string without spaces gets an encoding from the characters
in it, and three statistics, each compared with its distribution over ordinary
names, words and paths of that encoding:

* chi-squared: how evenly the characters use the encoding's alphabet,
* runs: how often small letters, capitals, digits and signs take turns,
* serial correlation between the codes of neighbouring characters.

The three p-values are combined, and strings are called secret at a limited
false discovery rate, controlled for each range of lengths by itself, because
short strings say less. The control needs only a histogram of the p-values.

Everything is made of DataFrame functions. Null and empty texts hold nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import spans as sp
from tarmac.llm.tables import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}+"
#: Strings to test hold a small letter or capital and a digit.
RANDOM = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]++"
#: Share of the strings called secret that may be ordinary.
FALSE_DISCOVERY = 0.01
#: Lengths from each of these to the next are judged together.
LENGTHS = [20, 28, 40, 64, 128]
#: The histogram has a step for each unit of -ln(p), up to this many.
STEPS = 200

#: What ordinary strings of an encoding look like, measured on names and paths in source code: the size of the
#: alphabet, the chance that two characters are equal, the chance that a character is of another class than the
#: last and its spread, and the serial correlation and its spread. Spreads are relative to independent characters.
ORDINARY = "letters equal turns turns_spread correlation correlation_spread".split()
#: Encodings by the characters of a string: hexadecimal, base32, letters of one case with digits; else base64.
ENCODINGS = [
    (r"^([0-9a-f]+|[0-9A-F]+)$", (16.0, 0.12, 0.10, 1.0, 0.0, 1.0)),
    (r"^([A-Z2-7=]+|[a-z2-7=]+)$", (32.0, 0.066, 0.10, 1.0, 0.0, 1.0)),
    (r"^([A-Z0-9]+|[a-z0-9]+)$", (36.0, 0.066, 0.10, 1.0, 0.0, 1.0)),
]
BASE64 = (64.0, 0.056, 0.32, 1.25, 0.5, 2.5)


def _rarity(z: Column) -> Column:
    """-ln of the chance that a normal variable exceeds z; any z below 0 counts as 0."""
    z = F.greatest(z, F.lit(0.0))
    return z * z / 2 + F.log((z + F.sqrt(z * z + 8 / math.pi)) * math.sqrt(math.pi / 2))


def evidence(value: Column) -> Column:
    """-ln(p) that an ordinary string looks as random as this one, by all three tests."""
    chars = F.split(value, "")
    n = F.char_length(value).cast("double")

    figures = lambda numbers: F.struct(*(F.lit(x).alias(name) for name, x in zip(ORDINARY, numbers, strict=True)))
    usual = figures(BASE64)
    for pattern, numbers in reversed(ENCODINGS):
        usual = F.when(value.rlike(pattern), figures(numbers)).otherwise(usual)
    size = usual["letters"]
    counts = F.transform(F.array_distinct(chars), lambda c: F.char_length(value) - F.char_length(F.replace(value, c, F.lit(""))))
    chi = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c) * size / n - n
    excess = n * (usual["equal"] * size - 1)
    even = (size - 1 + excess - chi) / F.sqrt(2 * (size - 1) + 4 * excess)

    classes = value
    for pattern, sign in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[^A-Za-z0-9]+", "-")):
        classes = F.regexp_replace(classes, pattern, sign)
    often = usual["turns"]
    turns = (F.char_length(classes) - 1 - often * (n - 1)) / (usual["turns_spread"] * F.sqrt((n - 1) * often * (1 - often)))

    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)
    mean = total(codes) / n
    spread = total(F.transform(codes, lambda c: c * c)) / n - mean * mean
    length = F.char_length(value) - 1
    together = total(F.zip_with(F.slice(codes, 1, length), F.slice(codes, 2, length), lambda a, b: a * b)) / (n - 1) - mean * mean
    serial = (usual["correlation"] - F.coalesce(F.try_divide(together, spread), F.lit(1.0))) * F.sqrt(n) / usual["correlation_spread"]

    # Fisher's method: the sum of three such numbers has this tail.
    s = _rarity(even) + _rarity(turns) + _rarity(serial)
    return s - F.log(1 + s + s * s / 2)


def known_secrets(text: Column) -> Column:
    """Spans of the kinds assign, access and hex."""
    value = lambda v: F.char_length(F.regexp_extract(v, ASSIGN, 2)) >= 8
    return F.concat(
        sp.find(text, ASSIGN, "assign", 0, value),
        sp.find(text, ACCESS, "access", 1, lambda v: F.char_length(v) >= 16),
        sp.find(text, HEX, "hex", 2),
    )


def _limits(tested: DataFrame) -> list[float]:
    """For each range of lengths the -ln(p) from which strings are secret."""
    step = F.least(F.floor("t.evidence"), F.lit(STEPS)).alias("step")
    counts: list[dict[int, int]] = [{} for _ in range(len(LENGTHS) + 1)]
    # A row for each range and step at most.
    for r in tested.select(F.explode("tested").alias("t")).groupBy("t.lengths", step).count().collect():
        counts[r["lengths"]][r["step"]] = r["count"]
    limits = []
    for own in counts:
        limit, beyond, n = float("inf"), 0, sum(own.values())
        for step in sorted(own, reverse=True):
            beyond += own[step]
            if n * math.exp(-step) <= FALSE_DISCOVERY * beyond:
                limit = float(step)
        limits.append(limit)
    return limits


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per document its spans: ``base`` of the known shapes, and ``random``, which never touch those.

    The spans hold places only; their values are null.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", known_secrets(F.col("text")).alias("base"), sp.find(F.col("text"), RANDOM, "random", 3).alias("others"))
    # The secrets themselves are not stored, only their places.
    place = lambda s: s.withField("value", F.lit(None).cast("string"))
    lengths = lambda s: sum((F.char_length(s["value"]) >= n).cast("int") for n in LENGTHS)
    judged = F.transform(sp.apart(F.col("others"), F.col("base")), lambda s: F.struct(place(s).alias("span"), lengths(s).alias("lengths"), evidence(s["value"]).alias("evidence")))
    tested = stored(found.select("doc_id", F.transform("base", place).alias("base"), judged.alias("tested")), "secrets")
    limits = F.array(*map(F.lit, _limits(tested)))
    secret = F.filter("tested", lambda t: t["evidence"] >= F.element_at(limits, t["lengths"] + 1))
    return tested.select("doc_id", "base", F.transform(secret, lambda t: t["span"]).alias("random"))


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known shape, a digest of their places, and all places."""
    found = find_secrets(documents)
    return found.select(
        "doc_id",
        *(sp.count(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(sp.listed(F.col("base")), 256).alias("base_sha256"),
        sp.listed(F.concat("base", "random")).alias("spans"),
    )
