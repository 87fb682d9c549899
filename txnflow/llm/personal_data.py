"""Personal data in text: fixed formats first, then identifiers that stand in the same contexts.

Addresses, cards and phone numbers found by their format are seeds.  The word before an identifier
makes a pattern with the rough type of what follows it: its characters and how many digits it has, not its
format.  Patterns that mostly hold known identifiers vouch for the others they hold, and those for further
patterns.  Only patterns with high confidence add spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from txnflow.workspace import checkpoint_root

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3
CONFIDENCE = 0.9
#: A pattern needs so many different identifiers, however large the corpus is.
LEAST_IDENTIFIERS = 20
#: Longer words are data, not identifiers.
LONGEST_IDENTIFIER = 64

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DIGIT_WORD = re.compile(r"[0-9][^ \t-\r]*")
_LAST_SPACE = re.compile(r".*[ \t-\r]", re.DOTALL)
_NUMBER = re.compile(r"[0-9+().-]+")
_DIGITS = re.compile(r"\d")


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def formatted(text: str) -> list[tuple[int, int, int]]:
    """Start, place in KINDS and end of every e-mail address, IP address, card and phone number."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _type(word: str) -> str:
    """What an identifier roughly is: an address, a number with few or many digits, or letters and digits."""
    if "@" in word:
        return "address"
    if not _NUMBER.fullmatch(word):
        return "code"
    if word.count(".") == 3:
        return "dotted"
    digits = len(_NO_DIGIT.sub("", word))
    return "short" if digits < 9 else "number" if digits < 14 else "long"


def _identifiers(text: str) -> Iterator[tuple[int, int, str]]:
    """Start and end of every word with a digit, less punctuation around it, and its pattern."""
    done = 0
    for m in _DIGIT_WORD.finditer(text):
        space = _LAST_SPACE.match(text, max(done, m.start() - LONGEST_IDENTIFIER), m.start())
        start = space.end() if space else max(done, m.start() - LONGEST_IDENTIFIER)
        done = m.end()
        word = text[start:done].rstrip(".,;:!?)]}\"'")
        start += len(word) - len(word := word.lstrip("([{\"'"))
        if 5 <= len(word) <= LONGEST_IDENTIFIER:
            before = text[max(0, start - LONGEST_IDENTIFIER) : start].split()
            yield start, start + len(word), f"{_DIGITS.sub('0', before[-1].lower()) if before else ''} {_type(word)}"


def learn_patterns(docs: DataFrame) -> dict[str, int]:
    """Patterns that hold personal data with high confidence, and the place in KINDS of what they hold.

    All of ``text`` is read.  Pattern and identifier pairs are summed up before they are shuffled;
    scores pass between the two sides in ROUNDS joins.  Only the patterns reach Spark's driver: words
    that nearly always introduce personal data.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int], int] = {}
            for text in batch.column(0).to_pylist():
                kinds = {start: kind for start, kind, _ in formatted(text or "")}
                for start, end, pattern in _identifiers(text or ""):
                    key = pattern, xxh64_intdigest(text[start:end].encode("utf-8", "surrogatepass")) - (1 << 63)
                    found[key] = max(found.get(key, -1), kinds.get(start, -1))
            yield pa.record_batch([[p for p, _ in found], [i for _, i in found], list(found.values())], ["pattern", "identifier", "kind"])

    checkpoint_root(docs.sparkSession)
    edges = docs.select("text").mapInArrow(pairs, "pattern string, identifier long, kind long")
    edges = edges.groupBy("pattern", "identifier").agg(F.max("kind").alias("kind")).checkpoint()
    known = edges.where("kind >= 0").groupBy("identifier").agg(F.max("kind").alias("of"), F.lit(1.0).alias("score"))
    patterns = None
    for _ in range(ROUNDS):
        scored = edges.join(known, "identifier", "left").groupBy("pattern", "of").agg(F.sum("score").alias("score"), F.count("*").alias("n"))
        patterns = scored.groupBy("pattern").agg(F.max_by("of", F.coalesce("score", F.lit(0.0))).alias("of"), F.max("score").alias("best"), F.sum("n").alias("n"))
        patterns = patterns.select("pattern", "of", (F.col("best") / F.col("n")).alias("score")).where((F.col("n") >= LEAST_IDENTIFIERS) & (F.col("score") >= CONFIDENCE)).checkpoint()
        vouched = edges.join(patterns, "pattern").select("identifier", F.when(F.col("kind") >= 0, F.col("kind")).otherwise(F.col("of")).alias("of"), "score")
        seeds = edges.where("kind >= 0").select("identifier", F.col("kind").alias("of"), F.lit(1.0).alias("score"))
        known = vouched.union(seeds).groupBy("identifier").agg(F.max_by("of", "score").alias("of"), F.max("score").alias("score"))
    return {row["pattern"]: row["of"] for row in patterns.collect()}


def _all_spans(text: str, patterns: dict[str, int]) -> list[tuple[int, int, int, bool]]:
    base = formatted(text)
    spans = [(*span, True) for span in base]
    i = reached = 0
    for start, end, pattern in _identifiers(text) if patterns else ():
        while i < len(base) and base[i][0] < end:
            reached, i = max(reached, base[i][2]), i + 1
        if reached <= start and pattern in patterns:
            spans.append((start, patterns[pattern], end, False))
    return sorted(spans)


def personal_data(text: Column | str, patterns: dict[str, int]) -> Column:
    """An array of ``kind``, ``start``, ``end`` (code points, exclusive) and ``by_format``, by start.

    Spans found by pattern never overlap those found by format.  Null and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_format", pa.bool_())]))

    def find(texts: pa.Array) -> pa.Array:
        spans = (_all_spans(x.as_py() or "", patterns) for x in texts)
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "by_format": f} for a, k, b, f in own] for own in spans], kind)

    return F.arrow_udf(find, "array<struct<kind string, start long, end long, by_format boolean>>")(text)


def redacted(text: Column | str, patterns: dict[str, int]) -> Column:
    """The text with every span of personal data replaced by its kind, as in ``<email>``; null stays null."""

    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            parts, done = [], 0
            for start, kind, end, _ in _all_spans(value or "", patterns):
                if start >= done:
                    parts += [value[done:start], f"<{KINDS[kind]}>"]
                done = max(done, end)
            out.append(value if value is None or not parts else "".join([*parts, value[done:]]))
        return pa.array(out, pa.string())

    return F.arrow_udf(redact, "string")(text)
