"""Personal data in texts, and words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. Removing them is not enough if a word next to them stands for the same
person wherever it occurs. How much a word reveals about such an entity is
measured over the corpus: the pointwise mutual information of the two, as a share
of all the information in the entity. At 1 the word never occurs without it. A
word above the first threshold is generalised to its class, above the second it
is removed, in every text that holds it: far from the entity or without it, the
word gives the same person away.

Copies of a passage are one piece of evidence, and a word needs several, so words
of an ordinary text with an address in it stay. Everything is made of DataFrame
functions. Null and empty texts hold nothing. Tables stored on the way hold digests
of the entities, never the entities themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import spans as sp
from tarmac.llm.tables import stored

#: \\G lets a match follow the last one at once; otherwise each run of characters is tried once, from its start.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Characters on either side of an entity in which words can reveal it.
REACH = 80
TERM = r"[\p{L}\p{N}_]{3,}+"
#: Different passages that must hold word and entity together.
EVIDENCE = 3
#: Shares of the entity's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.7, 0.9


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    twice = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, twice(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def entities(text: Column) -> Column:
    """Spans of the kinds email, ip, card and phone."""
    digits = lambda v: F.regexp_replace(v, "[^0-9]", "")
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.concat(
        sp.find(text, EMAIL, "email", 0),
        sp.find(text, IP, "ip", 1, lambda v: v.rlike(rf"^{part}(\.{part}){{3}}$")),
        sp.find(text, CARD, "card", 2, lambda v: F.char_length(digits(v)).between(12, 19) & _luhn(digits(v)), r"[0-9](?:[\x20-]?[0-9]){11}"),
        sp.find(text, PHONE, "phone", 3, lambda v: F.char_length(digits(v)).between(9, 15)),
    )


def _nearby(text: Column, spans: Column) -> Column:
    """For each span a key of its value, a key of the passage, and the words around it."""

    def around(parts: Column, s: Column) -> Column:
        begin = F.greatest(s["start"] - REACH, F.lit(0))
        before = sp.cut(parts, begin, s["start"])
        after = sp.cut(parts, s["end"], s["end"] + REACH)
        # Words that the passage's edges may have cut are left out.
        left = F.filter(sp.find(before, TERM, "term", 4), lambda w: (w["start"] > 0) | (begin == 0))
        right = F.filter(sp.find(after, TERM, "term", 4), lambda w: w["end"] < REACH)
        words = F.transform(F.concat(left, right), lambda w: F.lower(w["value"]))
        return F.struct(F.sha2(s["value"], 256).alias("entity"), F.xxhash64(before, after).alias("passage"), words.alias("words"))

    held = lambda found: F.when(F.size(found) > 0, sp.bound(sp.blocks(text), lambda parts: F.transform(found, lambda s: around(parts, s))))
    return sp.bound(spans, held)


def _terms(text: Column) -> Column:
    """The distinct words of a text in small letters."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def revealing_terms(documents: DataFrame) -> DataFrame:
    """The words (term, in small letters) that reveal an entity, and what to do with them: kind generalise or remove."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(texts.select(F.explode(_nearby(F.col("text"), entities(F.col("text")))).alias("n")).select("n.*"), "entities")

    near = found.select("entity", "passage", F.explode("words").alias("term"))
    passages = found.select("entity", "passage").distinct().groupBy("entity").agg(F.count("*").alias("of_entity"))
    together = near.distinct().groupBy("entity", "term").agg(F.count("*").alias("both")).where(f"both >= {EVIDENCE}")
    together = stored(together, "together")
    if together.isEmpty():
        return together.select("term", F.lit("").alias("kind"))

    held_by = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("of_term"))
    n = F.lit(float(max(2, texts.count())))
    gained = F.log(F.col("both") * n / (F.col("of_entity") * F.greatest("of_term", "both")))
    share = F.try_divide(gained, F.log(n / F.col("of_entity")))
    telling = together.join(passages, "entity").join(held_by, "term").groupBy("term").agg(F.max(share).alias("share"))
    kind = F.when(F.col("share") >= REMOVE, "remove").otherwise("generalise")
    return stored(telling.where(f"share >= {GENERALISE}").select("term", kind.alias("kind")), "revealing_terms")


def _marked(documents: DataFrame) -> DataFrame:
    """The documents with their spans: ``_base`` of the four kinds, and ``_revealing`` words."""
    terms = revealing_terms(documents)
    none = F.array().cast(sp.SPANS)
    if terms.isEmpty():
        return documents.select("*", entities(F.col("text")).alias("_base"), none.alias("_revealing"))
    held = documents.select("doc_id", F.explode(_terms(F.col("text"))).alias("term")).join(terms, "term")
    held = held.groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("term", "kind"))).alias("_kinds"))
    both = documents.join(stored(held, "texts_with_revealing_terms"), "doc_id", "left").withColumn("_base", entities(F.col("text")))

    kind = lambda word: F.element_at("_kinds", F.lower(word))
    words = sp.find(F.col("text"), TERM, "term", 4, lambda word: kind(word).isNotNull())
    named = F.transform(sp.apart(words, F.col("_base")), lambda w: w.withField("kind", kind(w["value"]))).cast(sp.SPANS)
    return both.withColumn("_revealing", F.when(F.col("_kinds").isNotNull(), named).otherwise(none)).drop("_kinds")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document its spans: ``base`` of the four kinds, and ``revealing`` words, of kind generalise or remove."""
    return _marked(documents.select("doc_id", "text")).select("doc_id", F.col("_base").alias("base"), F.col("_revealing").alias("revealing"))


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents, with entities replaced by their kind, and revealing words by their class or by nothing."""
    by_class = lambda v: F.when(v.rlike("^[0-9]+$"), "<NUMBER>").when(v.rlike(r"^\p{Lu}"), "<NAME>").otherwise("<WORD>")
    instead = lambda s: F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", by_class(s["value"])).otherwise(F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
    both = _marked(documents).withColumn("_spans", F.concat("_base", "_revealing"))
    return both.withColumn("text", sp.replaced(F.col("text"), F.col("_spans"), instead)).select(*documents.columns)


def personal_data_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of entities of each kind, a digest of their places, and all places."""
    found = find_personal_data(documents)
    return found.select(
        "doc_id",
        *(sp.count(F.col("base"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(sp.listed(F.col("base")), 256).alias("base_sha256"),
        sp.listed(F.concat("base", "revealing")).alias("spans"),
    )
