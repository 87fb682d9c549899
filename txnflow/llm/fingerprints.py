"""Document fingerprints from the terms that tell documents apart.

Very common and very rare terms are left out.  A document's remaining distinct terms are cut by
random subsets of the lexicon, and the sorted terms in each subset are hashed.  The subsets are as
many times smaller as the document has distinct words, so that each holds about one: an edit then
changes some hashes and leaves the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms in more than a quarter of the documents, or in fewer than one in 1000, are not used.
LOW_IDF, HIGH_IDF = 1.3863, 6.9078
SUBSETS = 32


def _terms(text: Column) -> Column:
    """Hashes of the distinct words of a text."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", "     ")
    words = F.filter(F.split(plain, " "), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _term(word: Column) -> Column:
    return F.shiftright(word, 32).cast("int")


def _part(term: Column, level: Column) -> Column:
    """Which of 2 ** level parts of the lexicon a term is in."""
    return F.shiftrightunsigned(F.hash(term), 1) % F.pow(F.lit(2.0), level).cast("int")


def lexicon(docs: DataFrame, low: float = LOW_IDF, high: float = HIGH_IDF) -> DataFrame:
    """The terms with ln(documents / documents with the term) within the bounds: ``word``, a hash, and ``term``, a shorter one.

    Every ``text`` is counted.  A term is in one of exp(high) documents at least, so there are at
    most exp(high) times as many terms as an average document has, however many documents there are.
    """
    counts = docs.select(F.explode(_terms(F.col("text"))).alias("word")).groupBy("word").count()
    used = counts.where(F.log(F.lit(docs.count()) / F.col("count")).between(low, high))
    return used.select("word", _term(F.col("word")).alias("term"))


def _near(level: Column) -> Column:
    """The terms in the first SUBSETS of 2 ** level parts of the lexicon, each with its part."""
    pairs = F.transform("terms", lambda term: F.struct(_part(term, level).alias("part"), term.alias("term")))
    return F.filter(pairs, lambda x: x["part"] < SUBSETS)


def _hashes(near: str) -> Column:
    """A hash of each part's terms; empty where the document has none of them."""
    own = lambda part: F.transform(F.filter(near, lambda x: x["part"] == part), lambda x: x["term"])
    hashes = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), own)
    # with a second mention, the optimizer works the column out once per row and not once per part
    return F.when(F.size(near) >= 0, F.array_join(F.transform(hashes, lambda terms: F.when(F.size(terms) > 0, F.hex(F.hash(terms).cast("long").bitwiseAND(0xFFFFFFFF))).otherwise("")), ","))


def fingerprints(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with a ``fingerprint`` of the whole text, which equal texts share.

    ``terms`` is a lexicon; its size has a bound, and every task gets it.  A text without any term in
    its subsets (a null or empty one too) has a hash of the text instead.  Other columns are kept, and one
    named ``fingerprint`` is replaced.
    """
    rest = F.struct(F.md5(F.coalesce("text", F.lit(""))).alias("whole"), F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c not in ("text", "fingerprint"))).alias("own"))
    rows = docs.select(F.monotonically_increasing_id().alias("id"), rest.alias("rest"), _terms(F.col("text")).alias("words"))
    # words outside the subsets are left out before the lexicon is asked and documents are shuffled
    level = F.floor(F.log2(F.size("words").cast("double"))).cast("int")
    rows = rows.select("id", "rest", level.alias("level"), F.filter("words", lambda word: _part(_term(word), level) < SUBSETS).alias("words"))
    rows = rows.select("id", "rest", "level", F.posexplode_outer("words").alias("at", "word"))
    # a document's other columns travel with its first term only
    rows = rows.withColumn("rest", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("rest")))
    found = rows.join(F.broadcast(terms), "word", "left").where("term is not null or rest is not null").groupBy("id")
    found = found.agg(F.first("rest", ignorenulls=True).alias("rest"), F.max("level").alias("level"), F.array_sort(F.collect_list("term")).alias("terms"))
    level = F.when(F.size("terms") > 0, F.col("level"))
    parts = found.select("rest", level.alias("level"), _near(level).alias("near"), _near(level + 1).alias("far"))
    value = F.concat_ws(":", F.col("level").cast("string"), _hashes("near"), _hashes("far"))
    return parts.select("rest.own.*", F.when(F.col("level").isNull(), F.col("rest.whole")).otherwise(value).alias("fingerprint")).drop("_")


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of lexicon subsets on which two fingerprints agree, of those that either one meets.

    Equal fingerprints give 1.  Documents that differ more than fourfold in terms give 0.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    parts_a, parts_b = F.split(a, ":"), F.split(b, ":")
    level_a, level_b = F.get(parts_a, F.lit(0)).try_cast("int"), F.get(parts_b, F.lit(0)).try_cast("int")
    level = F.greatest(level_a, level_b)
    at = lambda parts, own: F.split(F.get(parts, level - own + 1), ",")
    pairs = F.arrays_zip(at(parts_a, level_a).alias("a"), at(parts_b, level_b).alias("b"))
    met = F.size(F.filter(pairs, lambda x: (x["a"] != "") | (x["b"] != "")))
    same = F.size(F.filter(pairs, lambda x: (x["a"] != "") & (x["a"] == x["b"])))
    comparable = (F.size(parts_a) == 3) & (F.size(parts_b) == 3) & (F.abs(level_a - level_b) <= 1) & (met > 0)
    return F.when(a == b, F.lit(1.0)).when(comparable, same / met).otherwise(F.lit(0.0))
