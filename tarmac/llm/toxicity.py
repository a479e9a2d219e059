"""Toxic documents, and the sentences that make them so.

Labels exist for documents, not for sentences (multiple-instance learning). Each
sentence gets a probability from the weights of its words, and a document is
toxic if any sentence is: noisy-or, 1 - (1 - p1)(1 - p2)... The weights are
fitted to the documents' labels through that formula, so that blame settles on
the sentences that explain them, which can then be shown.

Words to weigh are chosen by how surely they occur more often in toxic
documents. Null and empty texts score 0. Rows with a null label teach nothing.
Without a toxic or without a clean example every text scores 0.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import slices

#: Learning uses about this many labelled documents at most, chosen by a hash of their ids.
MAX_EXAMPLES = 20_000
#: Words that can get a weight, and the fewest toxic examples that hold one.
MAX_TERMS, MIN_EXAMPLES = 1_000, 3
#: Log-odds of a sentence before its words' weights; sentences without a weighted word count as clean.
LEAK = -6.0
#: A word's weight before the fit, for each unit of its sure log-odds, and at most; the fit is drawn back to it.
PRIOR, PRIOR_MOST, RIDGE, STEPS = 3.0, 9.0, 0.02, 400
TOXIC_AT = 0.5

_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+|[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
#: Letters as Spark's regular expressions have them.
_WORD_SQL = r"[\p{L}]+"


def _examples(documents: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Texts with label 0 or 1; equal texts teach once."""
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    share = min(1.0, max_examples / max(1, known.count()))
    ids = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about max_examples small rows.
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id")
    return texts.groupBy(F.xxhash64("text"), F.length("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))


def _terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Words that toxic examples hold more often than clean ones, surest first, with the log-odds that are sure."""
    n = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not n.get(1) or not n.get(0):
        return {}
    counts = (
        examples.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD_SQL), F.lit(0)))).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where(F.col("bad") >= MIN_EXAMPLES)
    )
    odds = F.log((F.col("bad") + 0.5) / (n[1] + 1)) - F.log((F.col("good") + 0.5) / (n[0] + 1))
    surely = odds - 2 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    best = counts.select("term", surely.alias("surely")).where("surely > 0").orderBy(F.desc("surely"), "term").limit(max_terms)
    return {r["term"]: r["surely"] for r in best.collect()}


def _bags(examples: DataFrame, terms: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels, and one entry for each (document, sentence, term) that occurs."""

    def hits(batches):
        index = {t: i for i, t in enumerate(terms)}
        for part in slices(batches):
            found = [
                [[index[w] for w in index.keys() & set(_WORD.findall(s))] for s in _SENTENCE.findall(text.lower())]
                for text in part.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic").cast(pa.int32()), pa.array([[s for s in d if s] for d in found], pa.list_(pa.list_(pa.int32())))],
                names=["toxic", "sentences"],
            )

    rows = examples.mapInArrow(hits, "toxic int, sentences array<array<int>>").collect()
    label = np.array([r["toxic"] for r in rows], float)
    flat = [(d, (d, s), t) for d, r in enumerate(rows) for s, terms_of in enumerate(r["sentences"]) for t in terms_of]
    number = {key: i for i, key in enumerate(dict.fromkeys(key for _, key, _ in flat))}
    doc_of = np.array([d for d, _ in number], int)
    return label, doc_of, np.array([number[key] for _, key, _ in flat], int), np.array([t for _, _, t in flat], int)


def learn(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_terms: int = MAX_TERMS) -> dict[str, float]:
    """Word weights from documents (doc_id, text) and labels (doc_id, toxic)."""
    examples = _examples(documents, labels, max_examples)
    terms = _terms(examples, max_terms)
    if not terms:
        return {}
    label, doc_of, sentence, term = _bags(examples, list(terms))
    prior = np.minimum(PRIOR * np.array(list(terms.values())), PRIOR_MOST)
    weights, pace = prior, np.full(len(terms), 1e-8)
    for _ in range(STEPS):
        logit = LEAK + np.bincount(sentence, weights[term], len(doc_of))
        p = 1 / (1 + np.exp(-np.clip(logit, -40, 40)))
        clean = np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-12)), len(label)) - 1e-6
        toxic = -np.expm1(clean)
        # How much the fit gains when a sentence's log-odds grow.
        gain = p * np.where(label == 1, (1 - toxic) / toxic, -1.0)[doc_of]
        slope = np.bincount(term, gain[sentence], len(terms)) - RIDGE * (weights - prior)
        pace += slope**2
        weights = np.clip(weights + slope / np.sqrt(pace), 0, 30)
    return {t: float(w) for t, w in zip(terms, weights, strict=True) if w > 0.01}


def score(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``offending``: start, end and score of each sentence that is toxic by itself.

    Positions are in characters of the text, the end exclusive. Existing
    columns of these names are replaced.
    """
    rest = [c for c in documents.columns if c not in ("score", "offending")]
    places = "array<struct<start:int,end:int,score:double>>"
    schema = documents.select(*rest, F.lit(None).cast("double").alias("score"), F.lit(None).cast(places).alias("offending")).schema
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def scored(batches):
        known = weights.keys()
        for part in slices(batches):
            totals, offending = [], []
            for text in part.column("text").to_pylist():
                clean, found = 0.0, []
                if text and known & set(_WORD.findall(text.lower())):
                    for m in _SENTENCE.finditer(text):
                        if words := known & set(_WORD.findall(m[0].lower())):
                            p = 1 / (1 + math.exp(-LEAK - sum(weights[w] for w in words)))
                            clean += math.log1p(-min(p, 1 - 1e-12))
                            if p >= TOXIC_AT:
                                found.append({"start": m.start(), "end": m.end(), "score": p})
                totals.append(-math.expm1(clean))
                offending.append(found)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(totals, pa.float64()), pa.array(offending, arrow)], [*rest, "score", "offending"])

    return documents.select(*rest).mapInArrow(scored, schema)
