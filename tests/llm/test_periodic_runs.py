"""Periodic runs against a search at every period, over made-up texts."""

from __future__ import annotations

import random

import numpy as np

from tarmac.llm.periodic_runs import MIN_WORDS, find_runs, periodic_runs, run_digests


def runs_at_every_period(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(MIN_WORDS, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def random_words(pick: random.Random) -> list[int]:
    words = [pick.randrange(pick.choice([1, 2, 2, 3, 30])) for _ in range(pick.randrange(90))]
    if words and pick.random() < 0.6:
        at = pick.randrange(len(words))
        period = 1 + pick.randrange((len(words) - at) // 2 + 1)
        words = words[:at] + [words[min(len(words) - 1, at + i % period)] for i in range(len(words) - at)]
    return words + words[: pick.randrange(len(words) + 1)] if pick.random() < 0.4 else words


def test_runs_equal_a_search_at_every_period():
    pick = random.Random(6)
    fibonacci, following = [0], [0, 1]
    while len(following) < 250:
        fibonacci, following = following, following + fibonacci
    folded = [k.bit_count() % 2 for k in range(300)]
    texts = [[], [1], following, folded, [0] * 40 + [1] + [0] * 40 + [1] + [0] * 7, *(random_words(pick) for _ in range(1500))]
    for got, text in zip(find_runs([np.array(t, np.uint64) for t in texts]), texts, strict=True):
        assert [tuple(r) for r in got.tolist()] == runs_at_every_period(text)


def test_long_texts_take_little_more_than_their_share():
    for words in (np.zeros(200_000, np.uint64), np.arange(200_000, dtype=np.uint64) % np.uint64(1000)):
        (start, length, period), = find_runs([words])[0].tolist()
        assert (start, length) == (0, 200_000) and period in (1, 1000)


def test_repetitions_go_and_odd_rows_stay(spark):
    texts = [None, "", " \n\t ", "once  upon\ta time", "so " + "we go\n" * 9 + "on", "é " * 30, "a b c d e f g h " * 3]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(4, texts[4], 0)], "doc_id long, text string, runs int")
    out = sorted((r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in periodic_runs(docs).collect())
    assert out == [
        (0, "", []), (1, "", []), (2, "", []), (3, "once upon a time", []),
        (4, "so we go on", [(1, 18, 2)]), (4, "so we go on", [(1, 18, 2)]), (5, "é", [(0, 30, 1)]), (6, "a b c d e f g h", [(0, 24, 8)]),
    ]
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs).collect()}
    assert best[3] == (0, None, None, None, None) and best[6] == (1, 0, 24, 8, 3000)
    assert run_digests(docs.limit(0)).isEmpty()
