"""Sentence pieces against the library that made the vocabulary, over made-up texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from tarmac.llm.sentence_pieces import PieceCoder, encode_pieces, piece_digests


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR must name a folder with piece_bpe_32k.model")
    with open(path, "rb") as f:
        return f.read()


def random_texts() -> list[str]:
    pick = random.Random(5)
    pool = [*"aeinorst", " ", " ", "  ", "\n", "\t", "▁", "é", "́", "一", "😀", "\0", "ing", " the", "11", "<s>", "<0x0A>", " " * 11, " " * 16]
    mixed = ["".join(pick.choice(pool) for _ in range(pick.randrange(60))) for _ in range(3000)]
    narrow = ["".join(pick.choice(letters) for _ in range(pick.randrange(50))) for letters in ("ab", "st", "nos", "er s") for _ in range(300)]
    blanks = [" " * k + end for k in range(70) for end in ("", "the", "x ")]
    return [None, "", *mixed, *narrow, *blanks, "x" * 100_000, " " * 50_000, "word " * 30_000]


def test_ids_and_texts_equal_the_library(model):
    texts = random_texts()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    coder = PieceCoder(model)
    ids, first = coder.encode(texts)
    for k, (text, expected) in enumerate(zip(texts, library.encode([t or "" for t in texts]), strict=True)):
        own = ids[first[k] : first[k + 1]].tolist()
        assert own == expected, text
        assert coder.decode(own) == library.decode(expected)


def test_table_keeps_its_columns_and_rows(spark, model):
    rows = [(1, None, 5), (2, "", 6), (3, "same text", 7), (3, "same text", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded int")
    out = encode_pieces(docs, model)
    assert out.columns == ["doc_id", "text", "decoded", "piece_ids"]
    got = sorted((r.doc_id, r.decoded, len(r.piece_ids)) for r in out.collect())
    assert got[:2] == [(1, 5, 0), (2, 6, 0)] and got[2] == got[3] and got[3][2] > 0
    assert piece_digests(docs, model).count() == 4 and piece_digests(docs.limit(0), model).isEmpty()


def test_other_kinds_of_models_are_refused(model):
    # The settings come last; this one would drop repeated blanks.
    setting = model.rindex(b"\x20\x00")
    with pytest.raises(ValueError, match="byte-pair"):
        PieceCoder(model[:setting] + b"\x20\x01" + model[setting + 2 :])
