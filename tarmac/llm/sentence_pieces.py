"""Byte-pair encoding into sentence pieces, and decoding.

A text's words are encoded together, as flat numpy arrays. The text is cut
wherever no piece spans two neighbouring characters, and each distinct word of a
batch is encoded once. Then all words take part in rounds: in each round every
word merges its best-ranked pair of neighbouring symbols, wherever it occurs in
the word, from the left. Words without a pair left drop out of the arrays, and
the rest close up, until no pair remains anywhere.

Pieces of equal rank, which are runs of blanks, compete from left to right, so a
word merges one of them at a time. Characters that the vocabulary lacks become
their UTF-8 bytes.

Null and empty texts have no ids. Repeated texts have equal ids. Decoding turns
the sign U+2581 into a blank, as the vocabulary writes blanks with it, and bytes
that are not UTF-8 into U+FFFD. Ids beyond the vocabulary raise IndexError.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import Sums, ranges, slices

BLANK = "▁"
#: Kinds of pieces in a model file.
_NORMAL, _BYTE = 1, 6
#: Symbols from here on are characters that are no pieces.
_OTHER = 1 << 24
_NO_RANK = np.iinfo(np.int32).max


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol buffer."""
    at = 0

    def number() -> int:
        nonlocal at
        value, shift = 0, 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield key >> 3, data[at : at + size]
        at += size


class PieceCoder:
    """Encodes and decodes batches of texts by a byte-pair model file with byte fallback."""

    def __init__(self, model: bytes):
        pieces, settings = [], {3: 1, 4: 1, 5: 1}
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, _NORMAL)))
            elif field == 2:
                kind = dict(_fields(value)).get(3, 1)
            elif field == 3:
                settings |= dict(_fields(value))
        if kind != 2 or settings.get(2) or (settings[3], settings[4], settings[5]) != (1, 0, 1) or any(k in (4, 5) for *_, k in pieces):
            raise ValueError("only byte-pair models that keep a text's characters and blanks as they are can be used")
        self.of_byte = np.zeros(256, np.int32)
        self.texts = [b""] * len(pieces)
        ids = {}
        for k, (piece, _, kind) in enumerate(pieces):
            if kind == _BYTE:
                byte = int(piece[1:-1], 16)
                self.of_byte[byte], self.texts[k] = k, bytes((byte,))
            elif kind == _NORMAL:
                ids[piece], self.texts[k] = k, piece.replace(BLANK, " ").encode()
        if not self.of_byte.all():
            raise ValueError("the model has no pieces for single bytes")

        # Characters of the pieces, and which of them stand side by side in one.
        letters = {c: k for k, c in enumerate(sorted({c for piece in ids for c in piece}), 1)}
        self.letter = np.zeros(0x110000, np.int32)
        for c, k in letters.items():
            self.letter[ord(c)] = k
        self.letter[ord(" ")] = letters.get(BLANK, 0)
        self.symbol = np.array([0, *(ids.get(c, _OTHER + ord(c)) for c in letters)], np.int32)
        self.side_by_side = np.zeros((len(letters) + 1, len(letters) + 1), bool)

        order = {score: k for k, score in enumerate(sorted({pieces[k][1] for k in ids.values()}, reverse=True))}
        symbol = {c: _OTHER + ord(c) for c in letters} | ids
        pairs = []
        for piece, k in ids.items():
            for i in range(1, len(piece)):
                self.side_by_side[letters[piece[i - 1]], letters[piece[i]]] = True
                if piece[:i] in symbol and piece[i:] in symbol:
                    pairs.append((symbol[piece[:i]] << 32 | symbol[piece[i:]], k, order[pieces[k][1]]))
        self.pairs, self.merged, self.rank = (np.array(c) for c in zip(*sorted(pairs), strict=True))
        times = Counter(order[pieces[k][1]] for k in ids.values())
        self.tied = np.array([times[k] > 1 for k in range(len(order))])

        # Long runs of blanks can be cut if they become whole copies of the longest such piece.
        self.cut = 0
        longest = max((len(p) for p in ids if not p.strip(BLANK)), default=0)
        if longest and self.encode([" " * (3 * longest - 1)])[0].tolist() == [ids[BLANK * longest]] * 3:
            self.cut = longest

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and len(texts) + 1 offsets."""
        joined = "".join(" " + t for t in texts if t)
        begin = np.cumsum([0, *(len(t) + 1 if t else 0 for t in texts)])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        letter = self.letter[codes]
        new = np.ones(len(codes), bool)
        new[1:] = ~self.side_by_side[letter[:-1], letter[1:]]
        new[begin[:-1][begin[:-1] < begin[1:]]] = True
        if self.cut and " " * (self.cut + 1) in joined:
            blank = letter == self.letter[ord(" ")]
            run = blank & (new | ~np.roll(blank, 1))
            place = np.arange(len(codes))
            place -= np.maximum.accumulate(np.where(run, place, 0))
            new |= blank & (place % self.cut == 0)
        start = np.flatnonzero(new)
        size = np.diff(start, append=len(codes))

        _, example, word = np.unique(Sums(codes).hashes(start, size), return_index=True, return_inverse=True)
        within = ranges(start[example], size[example])
        symbols = np.where(letter[within] > 0, self.symbol[letter[within]], _OTHER + codes[within].astype(np.int32))
        ids, first = self._merge(symbols, size[example])
        n = np.diff(first)[word]
        ends = np.concatenate([[0], np.cumsum(n)])
        return ids[ranges(first[word], n)], ends[np.searchsorted(start, begin)]

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, given as symbols end to end, and their offsets."""
        n_words = len(sizes)
        word = np.repeat(np.arange(n_words), sizes)
        done = []
        while len(symbols):
            key = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
            pair = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            fits = (self.pairs[pair] == key) & (word[:-1] == word[1:])
            rank = np.full(len(symbols), _NO_RANK)
            rank[:-1][fits] = self.rank[pair[fits]]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            keep = best < _NO_RANK
            done.append((word[~keep], symbols[~keep]))

            hit = np.flatnonzero((rank == best) & keep)
            # Of overlapping pairs every other one merges, and of tied ones only a word's first.
            place = np.arange(len(hit))
            alone = np.diff(hit, prepend=-2) != 1
            free = (place - np.maximum.accumulate(np.where(alone, place, 0))) % 2 == 0
            hit = hit[np.where(self.tied[rank[hit]], np.diff(word[hit], prepend=-1) != 0, free)]
            symbols[hit] = self.merged[pair[hit]]
            keep[hit + 1] = False
            symbols, word = symbols[keep], word[keep]

        word, symbols = (np.concatenate(c) for c in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        size = np.ones(len(symbols), np.int64)
        other = np.flatnonzero(symbols >= _OTHER)
        spelt, which = np.unique(symbols[other], return_inverse=True)
        spelt = [self.of_byte[list(chr(c - _OTHER).encode())] for c in spelt.tolist()]
        size[other] = np.array([len(s) for s in spelt], np.int64)[which]
        at = np.concatenate([[0], np.cumsum(size)])
        ids = np.repeat(symbols, size)
        if len(other):
            ids[ranges(at[other], size[other])] = np.concatenate([spelt[k] for k in which])
        return ids, np.concatenate([[0], np.cumsum(np.bincount(word, size, n_words)).astype(np.int64)])

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def piece_coder(model: bytes) -> PieceCoder:
    """One coder for each model and Python worker."""
    return PieceCoder(model)


def encode_pieces(documents: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Adds the array column ``ids``: the text's piece ids, without marks of its begin or end.

    model is the content of a model file. A column of that name in documents is replaced.
    """
    schema = documents.drop(ids).withColumn(ids, F.lit(None).cast("array<int>")).schema

    def encode(batches):
        coder = piece_coder(model)
        for part in slices(batches, text):
            flat, first = coder.encode(part.column(text).to_pylist())
            column = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(flat))
            rest = [n for n in part.schema.names if n != ids]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in rest), column], [*rest, ids])

    return documents.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Adds the string column ``text``: what the ids stand for, empty for null or no ids."""
    schema = encoded.drop(text).withColumn(text, F.lit(None).cast("string")).schema

    def decode(batches):
        coder = piece_coder(model)
        for batch in batches:
            column = batch.column(ids)
            texts = pa.array((coder.decode(column[k].as_py() or []) for k in range(len(column))), pa.string())
            rest = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), texts], [*rest, text])

    return encoded.mapInArrow(decode, schema)


def piece_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of ids, and SHA-256 of the ids, joined by commas, and of the text decoded from them."""
    encoded = encode_pieces(documents.select("doc_id", "text"), model).select("doc_id", "piece_ids")
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
