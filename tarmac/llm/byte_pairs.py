"""Byte-level byte-pair encoding and decoding.

The merge ranks are turned into a finite-state transducer that reads a piece of
text byte by byte. Its states are sets of hypotheses: where the token being read
may have begun, and which tokens came before it. States and arcs are made when a
text first needs them (lazy determinisation) and then kept. A token is emitted
as soon as all hypotheses agree on it, which is after a bounded number of bytes,
so a piece takes time in proportion to its length.

A token may follow another only if encoding the two together gives the same two
tokens. That local test is enough: a sequence all of whose neighbours pass it is
the encoding of the whole piece.

Null and empty texts have no ids. Ids that the vocabulary lacks raise KeyError.
Decoding replaces bytes that are not UTF-8 by U+FFFD.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import slices

#: How texts are split before encoding: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space.
_BLANK = r"\t-\r \x85\xa0  -     　"
#: White space and what follows it up to the next white space; the split never joins two of these.
_CHUNKS = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
#: Recently encoded chunks that a worker keeps, and states and tested pairs of its transducer; more are made but not kept.
KEPT_CHUNKS, KEPT_STATES, KEPT_PAIRS = 200_000, 120_000, 200_000
#: Ids decoded at a time.
DECODE_STEP = 65_536


def read_ranks(path: str) -> bytes:
    """The content of a rank file: per line a token in base64 and its rank."""
    with open(path, "rb") as f:
        return f.read()


class _State:
    __slots__ = ("arcs", "hypotheses", "final")

    def __init__(self, hypotheses: tuple):
        self.hypotheses = hypotheses
        self.arcs: dict[int, tuple[_State, tuple[int, ...]]] = {}
        self.final = hypotheses[-1][1]


class Transducer:
    """Encodes one piece of text, as bytes, by the given ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.prefixes = {token[:k] for token in ranks for k in range(1, len(token))}
        self.parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.start = _State(((b"", (), b""),))
        self.states = {self.start.hypotheses: self.start}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes the token; None for a single byte or a token that no merges reach."""
        if token not in self.parts:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == 1 << 40:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.parts[token] = tuple(parts) if len(parts) == 2 else None
        return self.parts[token]

    def follows(self, left: bytes, right: bytes) -> bool:
        """Whether the encoding of left + right is these two tokens.

        Undoes the merges next to the boundary, latest first. The two tokens
        stand if no merge across the boundary was due before one undone.
        """
        if len(right) > 1 and not self.halves(right):
            return False
        if not left:
            return True
        due = 1 << 40
        while True:
            across = self.ranks.get(left + right, 1 << 40)
            if across < due:
                return False
            of_left = self.ranks[left] if len(left) > 1 else -1
            of_right = self.ranks[right] if len(right) > 1 else -1
            if of_left < 0 and of_right < 0:
                return True
            # Of equal merges the one further left comes first.
            if of_left > of_right:
                due, left = of_left, self.halves(left)[1]
            else:
                due, right = of_right + 1, self.halves(right)[0]

    def _arc(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        reached, whole, last = [], None, bytes((byte,))
        ranks, prefixes, pairs = self.ranks, self.prefixes, self.pairs
        for partial, done, before in state.hypotheses:
            grown = partial + last
            if whole is None and grown in ranks:
                pair = before, grown
                fits = pairs.get(pair)
                if fits is None:
                    fits = self.follows(before, grown)
                    if len(pairs) < KEPT_PAIRS:
                        pairs[pair] = fits
                if fits:
                    whole = b"", (*done, ranks[grown]), grown
            if grown in prefixes:
                reached.append((grown, done, before))
        if whole is None:
            raise ValueError("the vocabulary lacks a single byte")
        emitted = whole[1]
        for _, done, _ in reached:
            while done[: len(emitted)] != emitted:
                emitted = emitted[:-1]
        if emitted:
            agreed = len(emitted)
            reached = [(partial, done[agreed:], before) for partial, done, before in reached]
            whole = b"", whole[1][agreed:], whole[2]
        reached.append(whole)
        key = tuple(reached)
        target = self.states.get(key)
        if target is None:
            target = _State(key)
            if len(self.states) >= KEPT_STATES:
                return target, emitted
            self.states[key] = target
        state.arcs[byte] = target, emitted
        return target, emitted

    def encode(self, piece: bytes) -> list[int]:
        state, out = self.start, []
        for byte in piece:
            state, emitted = state.arcs.get(byte) or self._arc(state, byte)
            if emitted:
                out += emitted
        out += state.final
        return out


class Coder(dict):
    """Encodes and decodes texts; as a dict it keeps the packed ids of recent chunks."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.older: dict[str, bytes] = {}
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.transducer = Transducer(self.ranks)
        self.pieces = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{_BLANK}").replace(r"\s", f"[{_BLANK}]").replace(r"\S", f"[^{_BLANK}]"))

    def __missing__(self, chunk: str) -> bytes:
        packed = self.older.get(chunk)
        if packed is None:
            encode = self.transducer.encode
            packed = array("i", [i for piece in self.pieces.findall(chunk) for i in encode(piece.encode())]).tobytes()
        if len(chunk) <= 64:
            if len(self) >= KEPT_CHUNKS // 2:
                self.older = dict(self)
                self.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, _CHUNKS.findall(text))), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.decode_stream(iter([ids])))

    def decode_array(self, ids: np.ndarray) -> str:
        return "".join(self.decode_stream(ids[i : i + DECODE_STEP].tolist() for i in range(0, len(ids), DECODE_STEP)))

    def decode_stream(self, parts: Iterator[Iterable[int]]) -> Iterator[str]:
        """Text of ids that arrive in parts; a character cut by a part's end comes with the next part."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield machine.decode(b"".join(map(self.tokens.__getitem__, ids)))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def coder(rank_file: bytes) -> Coder:
    """One coder for each vocabulary and Python worker."""
    return Coder(rank_file)


def encode_texts(documents: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids", decoded: str | None = None, release: bool = False) -> DataFrame:
    """Adds the array column ``ids``: the text's token ids, empty for a null or empty text.

    With ``decoded``, a column of that name holds what the ids decode to, so that a
    round trip needs one vocabulary in memory and moves no ids between processes.
    With ``release``, each task drops its coder at the end: later work on the same
    executors gets about 180 MB a Python worker back, and each task starts cold.
    """
    added = [ids, decoded] if decoded else [ids]
    schema = documents.drop(*added).withColumn(ids, F.lit(None).cast("array<int>"))
    schema = (schema.withColumn(decoded, F.lit(None).cast("string")) if decoded else schema).schema

    def encode(batches):
        code = coder(rank_file)
        for part in slices(batches, text):
            packed = [code.encode(x or "") for x in part.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int32)
            columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(packed)))]
            if decoded:
                columns.append(pa.array(map(code.decode_array, packed), pa.string()))
            rest = [n for n in part.schema.names if n not in added]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in rest), *columns], [*rest, *added])
        if release:
            del code
            coder.cache_clear()
            # The transducer's states refer to each other.
            gc.collect()

    return documents.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, rank_file: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the string column ``text``: what the ids stand for, empty for null or no ids."""
    schema = encoded.drop(text).withColumn(text, F.lit(None).cast("string")).schema

    def decode(batches):
        code = coder(rank_file)
        for batch in batches:
            lists = batch.column(ids)
            texts = []
            for k in range(len(lists)):
                own = lists[k].values
                texts.append("" if own is None else code.decode_array(own.to_numpy(zero_copy_only=False)))
            rest = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(texts, pa.string())], [*rest, text])

    return encoded.mapInArrow(decode, schema)


def token_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: token count, and SHA-256 of its ids and of the text decoded from them.

    Equal decoded and source digests prove that the round trip loses nothing.
    """
    return encode_texts(documents.select("doc_id", "text"), rank_file, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
