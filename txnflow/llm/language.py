"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams, most frequent first.  A document gets
the language whose profile its own list resembles most: for each of its n-grams the distance is how
far out of place it stands in the profile, or the profile's length where it is missing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.text import slices

#: What a text without letters, or any text when no language was learned, is given.
UNDETERMINED = "und"
#: N-grams of up to three letters in a profile.
PROFILE_LENGTH = 300

_EDGE = 1  # stands for any run of characters that are no letters
_BITS = 21
_letters: list[np.ndarray] = []


class Profiles(NamedTuple):
    """``rank[i, j]``: place of n-gram ``grams[j]`` in the profile of ``languages[i]``, or its length."""

    languages: list[str]
    grams: np.ndarray
    rank: np.ndarray
    length: int


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool))
    return _letters[0]


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters (word edges included), and their counts."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, _EDGE).astype(np.int64)
    inner = codes != _EDGE
    codes = codes[inner | np.append(True, inner[:-1])]
    two = codes[:-1] << _BITS | codes[1:]
    three = (two[:-1] << _BITS | codes[2:])[codes[1:-1] != _EDGE]
    return np.unique(np.concatenate([codes[codes != _EDGE], two, three]), return_counts=True)


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles of the languages named in column ``lang``, counted over every ``text``.

    Rows without a language or text teach nothing.  Ties in frequency go to the smaller n-gram.
    Only the profiles, ``length`` n-grams per language, reach Spark's driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in slices(batches):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                seen.setdefault(lang, []).append(_grams("\n".join(own)))
                if len(seen[lang]) == 16:
                    seen[lang] = [_summed(seen[lang])]
        for lang, parts in seen.items():
            grams, counts = _summed(parts)
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), grams, counts], ["lang", "gram", "n"])

    rows = labelled.select(F.col("lang").cast("string"), F.col("text")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= length).collect()
    languages = sorted({r.lang for r in top})
    grams = np.unique(np.array([r.gram for r in top], np.int64))
    rank = np.full((len(languages), len(grams)), length)
    for r in top:
        rank[languages.index(r.lang), np.searchsorted(grams, r.gram)] = r.place - 1
    return Profiles(languages, grams, rank, length)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)


def _nearest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    grams, counts = _grams(text or "")
    grams = grams[np.argsort(-counts, kind="stable")[: profiles.length]]
    if not profiles.languages or not (grams != (_EDGE << _BITS | _EDGE)).any():
        return UNDETERMINED, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    rank = np.where(profiles.grams[at] == grams, profiles.rank[:, at], profiles.length)
    away = np.where(rank == profiles.length, profiles.length, np.abs(rank - np.arange(len(grams)))).sum(1)
    best = int(away.argmin())
    return profiles.languages[best], 1 - float(away[best]) / (profiles.length * len(grams))


def language(text: Column | str, profiles: Profiles) -> Column:
    """A struct of the text's language ``lang`` and how well it fits the profile, ``score`` (0 to 1).

    The whole text counts.  A null text, or one without letters, is ``und`` with score 0; among
    equally near languages the first by name wins.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def identify(texts: pa.Array) -> pa.Array:
        found = [_nearest(x.as_py(), profiles) for x in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found], kind)

    return F.arrow_udf(identify, "lang string, score double")(text)
