"""Training documents that hold benchmark items, copied or edited.

Runs of up to four words of a benchmark item are its possible seeds. A first pass
over the documents counts in how many of them each seed occurs, and each item
keeps its rare ones, measured against its own other seeds, so that an item that
leaked a thousand times keeps its seeds too. A second pass looks for the kept
seeds and aligns the item with the words around each hit (Smith-Waterman). The
item counts as leaked when at most a fifth of its words are changed, added or
missing. So few edits always leave some words in a row as they were, four in most
items and three in a few short ones, and seeds have that length.

Letter case and punctuation don't matter. Items of fewer than EDITED_WORDS words
count only if they occur word for word, as edited ones can't be told from common
phrases. The benchmark is handled in blocks of items, each held in memory; the
documents are never shuffled. Null and empty texts match nothing, items without a
word are in no text, and repeated items are reported under each id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import Words, slices, utf8

SEED, SIMILARITY = 4, 0.8
#: Items from this length on are also found with a fifth of their words edited.
EDITED_WORDS = 8
#: A seed is rare if no more documents hold it than this share of all, or than twice the median of the item's seeds.
RARE_SHARE = 1e-4
#: Items looked for at a time.
BLOCK_ITEMS = 20_000

_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(texts: pa.Array) -> Words:
    data, at = utf8(texts)
    return Words(data, at, _BREAKS)


def _seed_words(n: int) -> int:
    """How many words in a row surely survive in an item of n words, SEED at most."""
    edits = n // 5 if n >= EDITED_WORDS else 0
    return min(SEED, -(-(n - edits) // (edits + 1)))


class _Items:
    """Words and seeds of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = _words(pa.array(texts, pa.string()))
        self.words = [words.hashes[words.first[k] : words.first[k + 1]] for k in range(len(ids))]
        self.least = np.array([SIMILARITY if len(w) >= EDITED_WORDS else 1.0 for w in self.words])
        length = np.array([_seed_words(len(w)) for w in self.words])
        self.lengths = [n for n in np.unique(length).tolist() if n]
        runs, first = self._runs(words)
        own = length[words.doc[first]] == np.repeat(self.lengths, [len(words.runs(n)[0]) for n in self.lengths])
        runs, first = runs[own], first[own]
        item = words.doc[first]
        order = np.argsort(runs, kind="stable")
        self.ids, self.item, self.place = ids, item[order], (first - words.first[item])[order]
        self.seeds, self.start, of = np.unique(runs[order], return_index=True, return_inverse=True)
        self.of_entry = of
        self.stop = np.append(self.start[1:], len(order))
        self.rare = np.ones(len(order), bool)

    def _runs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run that is as long as some item's seeds."""
        found = [words.runs(n) for n in self.lengths] or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def keep_rare(self, held_by: np.ndarray, n_documents: int) -> None:
        """held_by: for each seed, how many documents hold it."""
        counts = held_by[self.of_entry]
        order = np.lexsort((counts, self.item))
        if not len(order):
            return
        items, begin, n = np.unique(self.item[order], return_index=True, return_counts=True)
        usual = np.zeros(len(self.ids))
        usual[items] = counts[order][begin + n // 2]
        self.rare = counts <= np.maximum(2 * usual[self.item], RARE_SHARE * n_documents + 1)

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of seed number and the index of its first word in the batch."""
        runs, first = self._runs(words)
        if not len(runs) or not len(self.seeds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)
        same = self.seeds[at] == runs
        return at[same], first[same]


def _align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment of the item with each window (rows): 1 for a match, -1 for a change, gap or addition."""
    step = np.arange(windows.shape[1] + 1)
    row = np.zeros((len(windows), windows.shape[1] + 1))
    best = np.zeros(len(windows))
    for word in item:
        new = np.zeros_like(row)
        new[:, 1:] = np.maximum(row[:, :-1] + np.where(windows == word, 1, -1), row[:, 1:] - 1)
        # A gap in the item may follow any cell further left.
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + step, axis=1) - step, 0)
        best = np.maximum(best, row.max(axis=1))
    return best


def _leaks(items: _Items, words: Words) -> Iterator[tuple[int, int, float]]:
    """Index of the text, index of the item, and similarity of each leak in a batch."""
    seed, at = items.hits(words)
    n = items.stop[seed] - items.start[seed]
    entry = np.repeat(items.start[seed], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat(at, n)
    at, entry = at[items.rare[entry]], entry[items.rare[entry]]
    item, begin = items.item[entry], at - items.place[entry]
    order = np.lexsort((begin, words.doc[at], item))
    item, begin, text = item[order], begin[order], words.doc[at][order]
    # A seed can be the whole of a short item.
    whole = np.array([len(w) <= SEED for w in items.words], bool)[item]
    for t, k in np.unique(np.stack([text[whole], item[whole]], axis=1), axis=0):
        yield int(t), int(k), 1.0
    item, begin, text = item[~whole], begin[~whole], text[~whole]
    for k in np.unique(item):
        own, slack = items.words[k], len(items.words[k]) // 4 + 1
        mine = item == k
        # Hits of one copy begin at nearly the same word: one window for each.
        places = np.unique(np.stack([text[mine], begin[mine] // slack], axis=1), axis=0)
        reach = (places[:, 1] * slack - slack)[:, None] + np.arange(len(own) + 3 * slack)
        inside = (reach >= words.first[places[:, 0]][:, None]) & (reach < words.first[places[:, 0] + 1][:, None])
        windows = np.where(inside, words.hashes[np.clip(reach, 0, len(words.hashes) - 1)], np.uint64(0))
        for i in range(0, len(windows), 4096):
            score = (1 + _align(own, windows[i : i + 4096]) / len(own)) / 2
            for j in np.flatnonzero(score >= items.least[k] - 1e-9):
                yield int(places[i + j, 0]), int(k), float(score[j])


def _blocks(benchmark: DataFrame, size: int) -> Iterator[_Items]:
    ids, texts = [], []
    for row in benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == size:
            yield _Items(ids, texts)
            ids, texts = [], []
    if ids:
        yield _Items(ids, texts)


def find_leaks(documents: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row (doc_id, item_id, similarity) for each document and each item that it holds."""
    texts = documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    n_documents, found = None, None
    for items in _blocks(benchmark, block_items):

        def count(batches, items=items):
            total = np.zeros(len(items.seeds), np.int64)
            rows = 0
            for part in slices(batches):
                words = _words(part.column("text"))
                seed, at = items.hits(words)
                held = np.unique(words.doc[at] * np.int64(len(items.seeds) + 1) + seed)
                np.add.at(total, held % (len(items.seeds) + 1), 1)
                rows += len(part)
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(total[some], rows))], names=["seed", "n"])

        held_by = np.zeros(len(items.seeds), np.int64)
        # A row for each seed of the block at most.
        for seed, n in texts.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n")).collect():
            if seed < 0:
                n_documents = n
            else:
                held_by[seed] = n
        items.keep_rare(held_by, n_documents or 0)

        def align(batches, items=items):
            for part in slices(batches):
                best: dict[tuple[int, int], float] = {}
                for text, item, score in _leaks(items, _words(part.column("text"))):
                    best[text, item] = max(score, best.get((text, item), 0.0))
                ids = part.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[t] for t, _ in best], pa.int64()), pa.array([items.ids[i] for _, i in best], pa.int64()), pa.array(best.values(), pa.float64())],
                    names=["doc_id", "item_id", "similarity"],
                )

        leaks = texts.mapInArrow(align, "doc_id long, item_id long, similarity double")
        found = leaks if found is None else found.union(leaks)
    return found if found is not None else texts.selectExpr("doc_id", "doc_id item_id", "0D similarity").where("false")
