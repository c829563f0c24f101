"""Packing documents into training sequences of a fixed length, in their order.

The documents' tokens form one stream. Windows of at most ``length`` tokens are cut from it, and the
cuts are chosen together: a window's padding and the harm of cutting inside a document are added up
over the whole stream, and dynamic programming finds the least sum. Cutting between documents is
free, at the end of a sentence cheap, inside a sentence dear. The best earlier cut for each place is
the least value within the last ``length`` tokens, which a monotone queue holds ready, so the time
grows with the number of possible cuts only.
"""

from __future__ import annotations

import json
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import extended
from turnstile.llm.tokens import encoder, read_tokenizer

SEQUENCE_TOKENS = 2048
# Harm of a cut, in tokens of padding.
SENTENCE_CUT = 4
WORD_CUT = 48
# Tokens that are packed together; a task holds about as many at once.
STREAM_TOKENS = 1 << 19
# Without a better place, a cut may fall after any so many tokens.
GRID_TOKENS = 64


def sentence_ends(content: str) -> np.ndarray:
    """For each token of a tokenizer file, whether it ends a sentence."""
    vocabulary = json.loads(content)["model"]["vocab"]
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, number in vocabulary.items():
        bare = token.removesuffix("</w>").rstrip("\"')")
        ends[number] = bare != "" and bare[-1] in ".!?"
    return ends


def choose_cuts(places: np.ndarray, harm: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Least cost up to each place, and the place where its last window begins.

    ``places`` ascend from 0, with no step over ``length``; ``harm`` is the cost of a cut at each.
    A window from place i to place j costs ``length - (places[j] - places[i]) + harm[j]``.
    """
    at, cost = places.tolist(), harm.tolist()
    best, back = [0.0] * len(at), [0] * len(at)
    # Candidates for the start of a window: their number and best[i] + at[i], which ascends.
    queue = deque([(0, 0.0)])
    for j in range(1, len(at)):
        low = at[j] - length
        while at[queue[0][0]] < low:
            queue.popleft()
        i, value = queue[0]
        best[j] = value + length - at[j] + cost[j]
        back[j] = i
        value = best[j] + at[j]
        while queue and queue[-1][1] >= value:
            queue.pop()
        queue.append((j, value))
    return np.array(best), np.array(back)


def _places(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and the harm of each cut."""
    harm = np.full(len(ids) + 1, np.inf)
    grid = np.arange(0, len(ids), min(GRID_TOKENS, length))
    harm[grid] = WORD_CUT
    harm[np.flatnonzero(ends[np.minimum(ids, len(ends) - 1)]) + 1] = SENTENCE_CUT
    harm[doc_ends] = 0
    harm[[0, -1]] = 0
    places = np.flatnonzero(np.isfinite(harm))
    return places, harm[places]


class _Packer:
    """Packs a partition's documents as they come; holds the tokens that have no sequence yet."""

    def __init__(self, ends: np.ndarray, length: int, first_sequence: int):
        self.ends, self.length, self.sequence = ends, length, first_sequence
        self.docs: list[tuple[object, int, int, np.ndarray]] = []
        self.held = 0

    def add(self, key, ids: np.ndarray) -> None:
        self.docs.append((key, 0, len(ids), ids))
        self.held += len(ids)

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of the sequences that are settled: (key, start, length, document tokens, sequence, offset, ids)."""
        if not self.docs:
            return []
        stops = np.cumsum([len(d[3]) for d in self.docs])
        places, harm = _places(np.concatenate([d[3] for d in self.docs]), stops, self.ends, self.length)
        best, back = choose_cuts(places, harm, self.length)
        j = len(places) - 1
        if not last:
            # The best cut within the last sequence's reach; what follows waits for more documents.
            near = np.searchsorted(places, places[-1] - self.length)
            j = int(near + np.argmin(best[near:]))
        cuts = [int(places[j])]
        while j:
            j = int(back[j])
            cuts.append(int(places[j]))
        cuts.reverse()
        out, d, done = [], 0, 0
        for low, high in zip(cuts, cuts[1:], strict=False):
            at = low
            while at < high:
                key, start, total, ids = self.docs[d]
                n = min(high, int(stops[d])) - at
                begin = at - (int(stops[d]) - len(ids))
                out.append((key, start + begin, n, total, self.sequence, at - low, ids[begin : begin + n].astype("<u4").tobytes()))
                at += n
                d += at == stops[d]
            self.sequence += 1
            done = high
        rest = self.docs[d:]
        if rest:
            key, start, total, ids = rest[0]
            skip = done - (int(stops[d]) - len(ids))
            rest[0] = (key, start + skip, total, ids[skip:])
        self.docs, self.held = rest, sum(len(x[3]) for x in rest)
        return out


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens, each document closed by ``end_id``.

    Returns ``id_col``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian unsigned
    32-bit integers). Documents keep the order in which the table's partitions hold them, and each
    partition is packed alone, so nothing is shuffled. A null text is an empty one, which leaves its
    end token. Rows of equal or null id are packed like any other; other columns are not read.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    names = ["start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches):
        made, end = encoder(content.value), np.array([end_id])
        packer = _Packer(sentence_ends(content.value), length, TaskContext.get().partitionId() << 33)
        kind = None

        def batch_of(pieces):
            key, start, size, total, sequence, offset, ids = zip(*pieces, strict=True)
            arrays = [pa.array(key, kind), *(pa.array(x, pa.int64()) for x in (start, size, total, sequence, offset)), pa.array(ids, pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, [id_col, *names])

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(key, np.r_[np.frombuffer(made.ids(text.as_py()), made.dtype), end])
                if packer.held >= STREAM_TOKENS and (pieces := packer.pack(last=False)):
                    yield batch_of(pieces)
        if pieces := packer.pack(last=True):
            yield batch_of(pieces)

    numbers = ", ".join(f"{name} bigint" for name in names[:-1])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, extended(docs.select(id_col), f"{numbers}, ids binary"))
