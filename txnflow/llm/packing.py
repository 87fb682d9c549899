"""Packing of documents into training sequences of a fixed number of tokens.

Documents keep their order.  Where one sequence ends and the next begins is chosen by dynamic
programming over document and sentence ends, so that padding plus a penalty for every document that
is cut is smallest.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame

from txnflow.llm.text import slices

SEQUENCE_TOKENS = 1024
#: Padding tokens that a cut is worth avoiding: at a sentence end, and within a sentence.
SENTENCE_CUT, INNER_CUT = 4, 48
#: Follows every document.
END_ID = 0

#: How the public byte-level vocabularies split a text before merging bytes.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Without a sentence end, a cut is considered after so many tokens.
_INNER_STEP = 128
_STREAM_TOKENS = 1 << 20
_KNOWN_WORDS = 300_000
#: One token where it stands in a text; its id follows those of the vocabulary's byte sequences.
END_OF_TEXT = "<|endoftext|>"
#: A space that belongs to a longer run of white space, not to the word after it.
_JOINED_SPACES = re.compile(r"\s (?!\S)").search


class _Encoder(dict):
    """Token ids of each word of text with the space before it, as little-endian 32-bit integers.

    A vocabulary splits a text into pieces before merging bytes, and a piece begins at every single
    space, so words can be encoded one by one, and each only once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        special = max(ranks.values()) + 1
        encoding = tiktoken.Encoding("ranks", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: special})
        self._encode = lambda text: encoding.encode(text, allowed_special="all")
        self.ends_sentence = np.zeros(special + 1, bool)
        self.ends_sentence[[i for token, i in ranks.items() if token[-1:] in b".!?\n"]] = True

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(self._encode(word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text or _JOINED_SPACES(text):
            return np.array(self._encode(text), "<u4").tobytes()
        if len(self) > _KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]))


_encoders: dict[str, _Encoder] = {}


def _encoder(name: str, ranks: dict[bytes, int]) -> _Encoder:
    """The encoder of the vocabulary of that name; a worker keeps the latest one for its next task."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = _Encoder(ranks)
    return _encoders[name]


def _cuts(ends: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """The cheapest way from 0 to the last of ``ends`` in steps of at most ``size``, as places in ``ends``.

    Costs are the unused part of each step plus the penalty of where it ends.  The queue holds the
    starting points within reach, cheapest first, so each point enters and leaves it once.
    """
    at, extra = ends.tolist(), penalties.tolist()
    before = [0] * len(at)
    queue = deque([(0, 0, -1)])  # cost so far plus position, position, place
    for j, end in enumerate(at):
        while queue[0][1] < end - size:
            queue.popleft()
        cost, _, before[j] = queue[0]
        cost += size + extra[j]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, end, j))
    path, j = [], len(at) - 1
    while j >= 0:
        path.append(j)
        j = before[j]
    return path[::-1]


def _candidates(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places to cut, with what a cut there costs."""
    cost = np.full(len(ids) + 1, -1, np.int8)
    cost[1:][ends_sentence[ids]] = SENTENCE_CUT
    cost[doc_ends] = 0
    places = np.flatnonzero(cost >= 0)
    gaps = np.diff(places, prepend=0)
    for i in np.flatnonzero(gaps > _INNER_STEP):
        cost[places[i] - gaps[i] + _INNER_STEP : places[i] : _INNER_STEP] = INNER_CUT
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def pack(docs: DataFrame, ranks_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ranks_file`` is a
    vocabulary of byte-level tokens in tiktoken's format, read where the job is started.  Each
    document is its whole text's ids, then one END_ID; an empty or null text is that id alone.

    Columns: ``doc_id``, ``start`` (the document's tokens before this piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence), ``ids`` (little-endian
    32-bit).  Each input partition is packed in its own order, so nothing is shuffled and a lost
    task can be done again alone; its last sequence may be short.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()
    name, pairs = hashlib.sha256(lines).hexdigest(), [line.split() for line in lines.splitlines()]
    ranks = SparkContext.getOrCreate().broadcast({base64.b64decode(token): int(i) for token, i in pairs})
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, ranks.value)
        sequence = TaskContext.get().partitionId() << 33
        end_id = np.array([END_ID], "<u4").tobytes()
        stream, doc_ids, lengths, skipped = b"", [], [], 0

        def packed(last: bool) -> pa.RecordBatch:
            """Pack the stream; unless it is the last part, its final sequence waits for more."""
            nonlocal stream, doc_ids, lengths, skipped, sequence
            ids = np.frombuffer(stream, "<u4")
            doc_ends = np.cumsum(lengths) - skipped
            places, penalties = _candidates(ids, doc_ends, encoder.ends_sentence)
            cuts = places[_cuts(places, penalties, size)]
            if not last:
                cuts = cuts[:-1]
            edges = np.union1d(cuts, doc_ends[doc_ends <= cuts[-1]])
            begins = np.append(0, edges[:-1])
            doc = np.searchsorted(doc_ends, begins, "right")
            own = np.searchsorted(cuts, begins, "right")
            begin_of_doc, begin_of_sequence = doc_ends - lengths, np.append(0, cuts)
            columns = [begins - begin_of_doc[doc], edges - begins, np.array(lengths)[doc], own + sequence, begins - begin_of_sequence[own]]
            texts = [stream[4 * a : 4 * b] for a, b in zip(begins.tolist(), edges.tolist(), strict=True)]
            out = pa.record_batch([pa.array(doc_ids, pa.int64()).take(pa.array(doc)), *columns, pa.array(texts, pa.binary())], names)
            first = int(np.searchsorted(doc_ends, cuts[-1], "right"))
            stream, sequence = stream[4 * int(cuts[-1]) :], sequence + len(cuts)
            skipped = int(cuts[-1] - begin_of_doc[first]) if first < len(lengths) else 0
            doc_ids, lengths = doc_ids[first:], lengths[first:]
            return out

        for batch in slices(batches):
            texts = [encoder.encode(text or "") + end_id for text in batch.column("text").to_pylist()]
            stream = b"".join([stream, *texts])
            doc_ids += batch.column("doc_id").to_pylist()
            lengths += [len(x) // 4 for x in texts]
            if len(stream) > 4 * _STREAM_TOKENS:
                yield packed(last=False)
        if doc_ids:
            yield packed(last=True)

    kinds = ["long"] * 6 + ["binary"]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds, strict=True))
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pieces, schema)
