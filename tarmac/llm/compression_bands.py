"""Quality rules from compression ratios.

A text that repeats itself compresses far below ordinary prose, and noise such
as encoded data hardly compresses at all. Each whole document and each full
chunk of it is compressed with zstandard, and the ratio must lie in the band for
its length: short texts compress less, so their limits are higher. The upper limits
lie between prose and random bytes written in base64 and broken into words. Below
256 bytes the two come close, and the limits stay just under the noise.

Plain counts of words, symbols, repeated lines and repeated passages come with
the verdict. Null and empty texts have no words, fail the base rules, and have
a null ratio. No text is rejected for its ratio below the shortest band.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tarmac.llm.words import BLANKS, Words, slices, utf8

#: From this many UTF-8 bytes on: the least and the greatest allowed ratio of compressed to original size.
BANDS = [
    (128, 0.30, 0.97), (160, 0.30, 0.95), (192, 0.30, 0.895), (256, 0.30, 0.87), (320, 0.30, 0.85), (384, 0.30, 0.81),
    (512, 0.28, 0.775), (768, 0.28, 0.755), (1024, 0.25, 0.735), (2048, 0.25, 0.725), (4096, 0.22, 0.72), (65536, 0.18, 0.72),
]
#: Chunks are cut at this many bytes; at most this share of a document's full chunks may lie outside the band.
CHUNK_BYTES, MAX_BAD_CHUNKS = 4096, 0.2
LEVEL = 3
#: Base rules: the fewest words, and the greatest percentage of words in repeated 5-word windows.
MIN_WORDS, MAX_REPEATED_PCT, WINDOW = 10, 20, 5
SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, n_chunks long, n_bad_chunks long"
)


def in_band(n_bytes: int, ratio: float) -> bool:
    """Whether a text of this many bytes may compress to this ratio."""
    band = next((b for b in reversed(BANDS) if n_bytes >= b[0]), None)
    return band is None or band[1] <= ratio <= band[2]


def repeated_words(words: Words) -> np.ndarray:
    """Per text, how many words lie in a window that the text holds more than once."""
    runs, first = words.runs(WINDOW)
    marks = np.zeros(len(words.hashes) + 1, np.int64)
    if len(runs):
        # The text's index goes into the key, so that only windows of one text meet.
        keys = runs + words.doc[first].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(runs), bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        np.add.at(marks, first[twice], 1)
        np.add.at(marks, first[twice] + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(marks[:-1]) > 0)])
    return covered[words.first[1:]] - covered[words.first[:-1]]


def _repeated_lines(text: str) -> int:
    blanks = BLANKS.decode()
    lines = [line for line in text.split("\n") if line.strip(blanks)]
    return len(lines) - len(set(lines))


def measure(documents: DataFrame) -> DataFrame:
    """Per document the counts, the compression ratio and the verdict ``kept``."""

    def measured(batches):
        pack = zstandard.ZstdCompressor(level=LEVEL).compress
        kinds = np.zeros((2, 256), np.int64)
        # A character counts at its first byte; bytes 128 to 191 continue one.
        kinds[0] = [not 128 <= b < 192 and b not in BLANKS for b in range(256)]
        kinds[1, list(SYMBOLS)] = 1
        for part in slices(batches):
            data, at = utf8(part.column("text"))
            words = Words(data, at)
            n_words, repeated = np.diff(words.first), repeated_words(words)
            chars, symbols = (np.diff(np.concatenate([[0], np.cumsum(k[data])])[at]) for k in kinds)
            lines = [_repeated_lines(x or "") for x in part.column("text").to_pylist()]
            ratios, chunks, bad, fine = [], [], [], []
            for k in range(len(part)):
                raw = data[at[k] : at[k + 1]].tobytes()
                ratio = len(pack(raw)) / len(raw) if raw else None
                of_chunks = [len(pack(raw[i : i + CHUNK_BYTES])) / CHUNK_BYTES for i in range(0, len(raw) - CHUNK_BYTES + 1, CHUNK_BYTES)]
                out = sum(not in_band(CHUNK_BYTES, r) for r in of_chunks)
                ratios.append(ratio)
                chunks.append(len(of_chunks))
                bad.append(out)
                fine.append(ratio is not None and in_band(len(raw), ratio) and out <= MAX_BAD_CHUNKS * len(of_chunks))
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PCT * n_words)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(n_words), pa.array(chars), pa.array(symbols), pa.array(lines, pa.int64()),
                 pa.array(repeated), pa.array(failed), pa.array(~failed & np.array(fine, bool)),
                 pa.array(ratios, pa.float64()), pa.array(chunks, pa.int64()), pa.array(bad, pa.int64())],
                names=[c.split()[0] for c in SCHEMA.split(", ")],
            )

    return documents.select("doc_id", "text").mapInArrow(measured, SCHEMA)
