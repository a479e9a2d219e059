"""Places in a text, as DataFrame expressions.

A span is a struct (start, rank, end, kind, value). Positions count characters
from 0, the end is exclusive; rank orders kinds that start at the same place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


#: Distances over which running results are combined, each twice the last.
REACHES = [1 << k for k in range(30)]
#: Characters of a block, see blocks().
BLOCK = 1024


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it; ``combine(before, now)`` must be associative.

    Takes n log n steps. Growing an array item by item would copy it each time.
    """

    def reach(done: Column, step: Column) -> Column:
        further = F.transform(done, lambda now, i: F.when(i >= step, combine(F.get(done, i - step), now)).otherwise(now))
        return F.when(F.size(done) > step, further).otherwise(done)

    return F.aggregate(F.array(*map(F.lit, REACHES)), items, reach)


def blocks(text: Column) -> Column:
    """The text in blocks of equal length, from which cut() takes parts without counting from the text's start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """The characters from start to end of a text in blocks; less where the text ends earlier."""
    first = F.floor(start / BLOCK).cast("int")
    held = F.slice(parts, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), start - first * BLOCK + 1, F.greatest(end - start, F.lit(0)))


def find(text: Column, pattern: str, kind: str, rank: int, valid: Callable[[Column], Column] | None = None, first: str | None = None) -> Column:
    """All matches of a Java regular expression, leftmost first and without overlap, that are valid.

    ``first`` is a cheaper expression that every text with a valid match
    contains; other texts are not searched. A null text has no matches.
    """
    # The text between the matches and the matches themselves take turns.
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    length = lambda p: F.char_length(p["gap"]) + F.coalesce(F.char_length(p["hit"]), F.lit(0))

    def span(p: Column, end: Column) -> Column:
        start = end - F.char_length(p["hit"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), p["hit"].alias("value"))

    placed = bound(pieces, lambda ps: F.zip_with(ps, running(F.transform(ps, length), lambda before, now: before + now), span))
    found = F.filter(placed, lambda s: s["value"].isNotNull() & (valid(s["value"]) if valid else F.lit(True)))
    return F.when(text.rlike(first or pattern), found).otherwise(F.array().cast(SPANS))


def apart(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of the others, by their ends."""
    # Sorted so that each span follows all others that begin before its end.
    own = F.transform(spans, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("other"), F.lit(0).alias("taken"), s.alias("span")))
    rest = F.transform(others, lambda s: F.struct(s["start"].alias("at"), F.lit(1).alias("other"), s["end"].alias("taken"), s.alias("span")))

    def free(both: Column) -> Column:
        taken = running(F.transform(both, lambda s: s["taken"]), F.greatest)
        own = lambda ends: F.filter(both, lambda s, i: (s["other"] == 0) & (F.get(ends, i) <= s["span"]["start"]))
        return F.transform(bound(taken, own), lambda s: s["span"])

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bound(F.array_sort(F.concat(own, rest)), free)).otherwise(spans)


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end by place, separated by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """The text with each span replaced; of overlapping spans the first counts, and reaches to the end of the last."""

    def put(parts: Column, sorted_spans: Column, reached: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            begin = F.coalesce(F.get(reached, i - 1), F.lit(0))
            return F.when(s["start"] >= begin, F.concat(cut(parts, begin, s["start"]), by(s))).otherwise("")

        rest = cut(parts, F.get(reached, F.size(reached) - 1), F.char_length(text))
        return F.concat(F.array_join(F.transform(sorted_spans, piece), ""), rest)

    ends = lambda found: running(F.transform(found, lambda s: s["end"]), F.greatest)
    put_in = lambda parts: bound(F.array_sort(spans), lambda found: bound(ends(found), lambda reached: put(parts, found, reached)))
    return F.when(F.size(spans) > 0, bound(blocks(text), put_in)).otherwise(text)
