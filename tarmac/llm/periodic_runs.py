"""Stretches of words that repeat with a period, as boilerplate and stuck generators leave them.

A run is a stretch whose words are equal ``period`` places apart, with the
smallest such period, of MIN_WORDS words and two periods at least, that neither
neighbouring word prolongs. All runs of a text are found, of any period:

1. Periods below SHORT: the text is compared with itself at each such lag.
2. Longer ones, scale by scale, each with windows twice as wide: a position is a
   window's minimum if no suffix that begins in the window sorts before its own.
   Inside a run the suffixes sort alike one period later, so the next suffix to
   sort before a minimum begins exactly one period on. Each run has such a pair
   under the usual order of words or under the reverse one.
3. Each pair at distance p is a seed. It grows to the left and right while the
   words p places apart are equal, and is a run if it gets long enough.

Suffixes are sorted by doubling the number of words compared, and the ranks of
each step serve to grow the seeds in few steps. Texts in which no six words occur
twice hold no run and are left out from the start.

Null, empty and short texts have no runs. Repeated rows have equal results.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import Words, ranges, slices, utf8

MIN_WORDS = 12
#: Periods below this are searched at each lag; a power of two.
SHORT = 8
#: Every run holds this many words twice.
_REPEATED = 6


def _suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two the rank of the words that begin at each place, as many as that; the last ranks all suffixes.

    words ends in a value of its own, so that all suffixes differ.
    """
    order = np.argsort(words, kind="stable")
    ranks = np.empty(len(words), np.int32)
    ranks[order] = np.searchsorted(words[order], words[order])
    steps = [ranks]
    while True:
        size = np.bincount(ranks, minlength=len(words))
        tied = np.flatnonzero(size[ranks] > 1)
        if not len(tied):
            return steps
        # What follows a tied stretch lies within the text, as stretches at its end are not tied.
        own, following = ranks[tied], ranks[tied + (1 << len(steps) - 1)]
        order = np.lexsort((following, own))
        tied, own, following = tied[order], own[order], following[order]
        place = np.arange(len(tied))
        group = np.diff(own, prepend=-1) != 0
        part = group | (np.diff(following, prepend=-1) != 0)
        group, part = (np.maximum.accumulate(np.where(new, place, 0)) for new in (group, part))
        ranks = ranks.copy()
        ranks[tied] = own + (part - group)
        steps.append(ranks)


def _seeds(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, from SHORT on, of each window minimum and the next suffix that sorts before it."""
    places, periods = [], []
    lowest = [order]
    at = np.arange(len(order))
    scale = 0
    while len(at):
        width = 1 << scale
        # The next ``width`` suffixes were no lower; look through as many again.
        at = at[at + width < len(order)]
        found = at + width
        stays = np.ones(len(at), bool)
        for k in range(scale, -1, -1):
            inside = found + (1 << k) <= len(order)
            higher = np.zeros(len(at), bool)
            higher[inside] = lowest[k][found[inside]] > order[at[inside]]
            higher &= found + (1 << k) <= at + 2 * width
            found = np.where(higher, found + (1 << k), found)
        stays = found == at + 2 * width
        if width >= SHORT:
            seed = ~stays & (found < len(order))
            places.append(at[seed])
            periods.append((found - at)[seed])
        at = at[stays]
        low = lowest[-1]
        lowest.append(np.minimum(low[: len(low) - width], low[width:]) if len(low) > width else low[:0])
        scale += 1
    return np.concatenate([*places, at[:0]]), np.concatenate([*periods, at[:0]])


def _grown(steps: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest stretch around each seed with its period."""
    last = len(steps[0])
    right, left = at.copy(), at.copy()
    for k in range(len(steps) - 1, -1, -1):
        width, ranks = 1 << k, steps[k]
        # A step is taken twice, as the widest one may fit more than once.
        for _ in range(2):
            other = right + period
            ok = other + width <= last
            ok[ok] = ranks[right[ok]] == ranks[other[ok]]
            right[ok] += width
            ok = left >= width
            ok[ok] = ranks[left[ok] - width] == ranks[left[ok] - width + period[ok]]
            left[ok] -= width
    return left, right + period - left


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Per text, given as one number for each word, its runs as rows (start, length, period), sorted."""
    if not texts:
        return []
    sizes = np.array([len(t) for t in texts])
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    # Each text ends in a number of its own, below those of all words.
    _, words = np.unique(np.concatenate(texts), return_inverse=True)
    line = np.empty(first[-1], np.int64)
    line[first[1:] - 1] = np.arange(len(texts))
    line[ranges(first[:-1], sizes)] = words + len(texts)

    steps = _suffix_ranks(line)
    found = []
    for lag in range(1, min(SHORT, len(line))):
        same = np.concatenate([[False], line[:-lag] == line[lag:], [False]])
        begin, end = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
        found.append((begin, end - begin + lag, np.full(len(begin), lag)))
    for order in (steps[-1], len(line) - steps[-1]):
        at, period = _seeds(order)
        found.append((*_grown(steps, at, period), period))
    start, length, period = (np.concatenate(c) for c in zip(*found, strict=True))
    long = length >= np.maximum(MIN_WORDS, 2 * period)
    start, length, period = start[long], length[long], period[long]
    # A run is also found at multiples of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    text = np.searchsorted(first, start[order], "right") - 1
    rows = np.stack([start[order] - first[text], length[order], period[order]], axis=1)
    return np.split(rows, np.searchsorted(text, np.arange(1, len(texts))))


def _repetitive(words: Words) -> np.ndarray:
    """Indices of the texts that hold some _REPEATED words twice."""
    hashes, at = words.runs(_REPEATED)
    text = words.doc[at]
    order = np.lexsort((hashes, text))
    twice = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.unique(text[order][1:][twice])


def _digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document: its runs, and the text without their repetitions, words joined by single blanks.

    Columns: doc_id, runs (list of start, length and period, counted in words, by
    start and then period), collapsed. A word is left out of collapsed if it lies
    in a run beyond its first period. Columns of other names are ignored.
    """
    place = "array<struct<start:long,length:long,period:long>>"
    fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches):
        for part in slices(batches):
            data, at = utf8(part.column("text"))
            words = Words(data, at)
            some = _repetitive(words)
            own = [words.hashes[words.first[k] : words.first[k + 1]] for k in some]
            runs = dict(zip(some.tolist(), find_runs(own), strict=True))
            texts, rows, sizes = [], [], []
            for k in range(len(part)):
                text = data[at[k] : at[k + 1]].tobytes().split()
                mine = runs.get(k)
                if mine is not None and len(mine):
                    marks = np.zeros(len(text) + 1, np.int64)
                    start, length, period = mine.T
                    np.add.at(marks, start + period, 1)
                    np.add.at(marks, start + length, -1)
                    text = [text[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0)]
                    rows.append(mine)
                texts.append(b" ".join(text))
                sizes.append(len(mine) if mine is not None else 0)
            flat = np.concatenate([*rows, np.zeros((0, 3), np.int64)])
            structs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(fields))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), structs)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, f"doc_id long, runs {place}, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smaller period. Without
    runs its columns are null.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("longest"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(documents).withColumn("best", best)
    length, period = -F.col("best.longest"), F.col("best.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
