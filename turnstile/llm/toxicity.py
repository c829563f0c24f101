"""Toxic text: a subsequence string-kernel SVM with Nystrom landmarks.

An insult is rarely spelt one way: letters are dropped in ("id.iot"), spaced out ("i d i o t") or
swapped for digits, and stems take new endings. The classifier therefore compares *fragments* (the
words of a text, with spelt-out letters joined) by the letter subsequences they share. A
subsequence is four letters in order within a span of at most six; each skipped letter multiplies
its weight by ``DECAY``. Two fragments are alike when many of their subsequences agree, gaps or not.

Labels mark whole texts. A toxic text is positive through its most suspicious fragment, which is
chosen anew from the current model; clean texts are negative through theirs. A linear SVM is fitted
on the kernel against a few hundred landmark fragments (the Nystrom features). Because the kernel is
a dot product over subsequences, the fitted model folds into one weight for each subsequence, so
scoring needs no landmark and costs a fixed number of table look-ups for each letter, whatever the
text's length.

The choice of fragments can go astray. So several models are fitted, each without another part of the
texts, and their weights are averaged: what only one of them took for an insult then counts for little.

Letters of other scripts have codes made from the whole character, and their subsequences have a half of
the weights to themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import extended, free_name, text_slices

# Labelled texts of either class that the model is fitted on, at most, and their longest length.
MAX_TRAINING_TEXTS = 1_500
MAX_TRAINING_CHARS = 100_000
LANDMARKS = 256
# Parts of the training texts, each left out of one model, and fits of each model.
PARTS = 4
TURNS = 2
DECAY = 0.6
THRESHOLD = 0.7

_EDGE = 31
# (offsets of the four letters, weight) for every subsequence within a span of six letters.
_PATTERNS = [
    ((0, *rest), DECAY ** (rest[-1] - 3)) for rest in combinations(range(1, 6), 3)
]
# Subsequences of Latin letters only; as many more numbers are hashed from all others.
_LATIN = 1 << 20
_SIZE = 2 * _LATIN


def _letter_codes() -> np.ndarray:
    """For each UTF-8 byte: 0 for a byte that is skipped, 1-26 for a letter, higher for other scripts."""
    codes = np.zeros(256, np.uint8)
    for byte in range(0x80, 0xC0):
        codes[byte] = 27 + byte % 4
    for i in range(26):
        codes[ord("a") + i] = codes[ord("A") + i] = i + 1
    # Second bytes of accented Latin letters count as the plain letter.
    plain = "aaaaaaaceeeeiiiidnooooo.ouuuuyts"
    for i, letter in enumerate(plain):
        if letter != ".":
            codes[0x80 + i] = codes[0xA0 + i] = ord(letter) - ord("a") + 1
    codes[0x9F] = ord("s") - ord("a") + 1
    # Digits and signs that stand in for letters.
    for sign, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}.items():
        codes[ord(sign)] = ord(letter) - ord("a") + 1
    return codes


_CODES = _letter_codes()
# Lower case of the characters that UTF-8 writes with two bytes, such as Greek and Cyrillic letters.
_LOWER = np.array([ord(chr(i).lower()[0]) for i in range(0x800)])


def _other_scripts(data: np.ndarray, codes: np.ndarray) -> None:
    """Give each character from Greek on one code, from 32 to 254, at its first byte.

    Characters that begin with the byte E2 are signs, not letters, and stay as they are.
    """
    at = np.flatnonzero((data >= 0xCD) & (data != 0xE2))
    lead = data[at].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    point = lead & (0x7F >> size)
    for k in (1, 2, 3):
        more = size > k
        point[more] = point[more] << 6 | data[at[more] + k] & 0x3F
        codes[at[more] + k] = 0
    point[size == 2] = _LOWER[point[size == 2]]
    codes[at] = 32 + point % 223


_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def fragments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of the fragments in UTF-8 ``data``, where each fragment starts, and its first byte.

    Each fragment is framed by an edge code, so that it has at least three codes. Single letters
    between blanks are joined to one fragment; anything that is not a letter is skipped.
    """
    codes = _CODES[data]
    if len(data) and data.max() >= 0xCD:
        _other_scripts(data, codes)
    blank = _BLANK[data]
    solid = np.flatnonzero((codes > 0) & ~blank)
    if not len(solid):
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = np.cumsum(blank)[solid]
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    lone = np.diff(np.r_[first, len(solid)]) == 1
    keep = np.r_[True, ~(lone[1:] & lone[:-1])]
    first = first[keep]
    # An edge before each fragment and one after the last close every fragment on both sides.
    letters = np.insert(codes[solid].astype(np.int32), first, _EDGE)
    starts = first + np.arange(len(first))
    return np.r_[letters, _EDGE].astype(np.int32), starts, solid[first]


def _keys(letters: np.ndarray, starts: np.ndarray):
    """For each pattern: subsequence number at each letter, and whether it ends inside the fragment."""
    n = len(letters)
    ends = np.r_[starts[1:], n - 1]
    room = np.repeat(ends, np.diff(np.r_[starts, n])) - np.arange(n)
    padded = np.r_[letters, np.zeros(8, np.int32)]
    others = n and letters.max() >= 32
    for offsets, weight in _PATTERNS:
        key = padded[:n].copy()
        for step in offsets[1:]:
            key <<= 5
            key |= padded[step : step + n]
        if others:
            parts = [padded[step : step + n].astype(np.uint64) for step in offsets]
            whole = parts[0] << np.uint64(24) | parts[1] << np.uint64(16) | parts[2] << np.uint64(8) | parts[3]
            hashed = (whole * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int32)
            key = np.where(np.maximum.reduce(parts) >= 32, _LATIN + hashed, key)
        yield key, room >= offsets[-1], weight


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a fragment's feature vector when its subsequences all differ; never under one."""
    total = np.zeros(len(lengths))
    for offsets, weight in _PATTERNS:
        total += np.maximum(lengths - offsets[-1], 0) * weight**2
    return np.sqrt(np.maximum(total, 1.0))


def _scores(letters: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Folded kernel value of each fragment."""
    total = np.zeros(len(letters), np.float32)
    for key, inside, weight in _keys(letters, starts):
        total += weights[key] * (inside * np.float32(weight))
    # Framed length: letters and both edges.
    lengths = np.diff(np.r_[starts, len(letters) - 1]) + 1
    return np.add.reduceat(total, starts) / _norms(lengths)


def _features(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse normalised features: fragment number, subsequence, value."""
    n = len(letters)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))
    lengths = np.diff(np.r_[starts, n - 1]) + 1
    norms = _norms(lengths)
    rows, cols, values = [], [], []
    for key, inside, weight in _keys(letters, starts):
        rows.append(owner[inside])
        cols.append(key[inside])
        values.append(weight / norms[owner[inside]])
    return np.concatenate(rows), np.concatenate(cols), np.concatenate(values)


def _framed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of ready-made fragments (bytes of letter codes) and where each starts."""
    starts = np.cumsum([0, *[len(w) + 1 for w in words[:-1]]])
    joined = b"".join(bytes([_EDGE]) + w for w in words) + bytes([_EDGE])
    return np.frombuffer(joined, np.uint8).astype(np.int32), starts.astype(np.int64)


def _kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Subsequence kernel of each word with each landmark."""
    rows, cols, values = _features(*_framed(landmarks))
    used, place = np.unique(cols, return_inverse=True)
    table = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(table, (place, rows), values)
    index = np.full(_SIZE, len(used), np.int32)
    index[used] = np.arange(len(used))
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for at in range(0, len(words), 2_000):
        part = words[at : at + 2_000]
        r, c, v = _features(*_framed(part))
        hit = index[c] < len(used)
        np.add.at(out, at + r[hit], table[index[c[hit]]] * v[hit, None].astype(np.float32))
    return out


def _squared_hinge(z: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Linear SVM with squared hinge loss and balanced classes, by Newton steps; last weight: bias."""
    x = np.c_[z, np.ones(len(z))].astype(float)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y) * cost
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        active = y * (x @ w) < 1
        xa, sa = x[active], share[active]
        new = np.linalg.solve(ridge + (xa * sa[:, None]).T @ xa, (xa * sa[:, None]).T @ y[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """One weight for each letter subsequence, and how a text's fragments make its probability."""

    weights: np.ndarray
    bias: float
    line: np.ndarray

    def margin(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _scores(letters, starts, self.weights) + self.bias

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """0 to 1, from a row of evidence for each text; a text without any letter has 0."""
        logit = _text_features(evidence) @ self.line
        return np.where(evidence[:, 2] > 0, 1 / (1 + np.exp(-np.clip(logit, -50, 50))), 0.0)


def add_evidence(evidence: np.ndarray, rows: np.ndarray, margin: np.ndarray) -> None:
    """Add fragments of texts to their rows: the largest margin, the hits and all fragments.

    Fragments of a text follow each other. A hit counts in part where the margin is near zero.
    """
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    at = rows[first]
    evidence[at, 0] = np.maximum(evidence[at, 0], np.maximum.reduceat(margin, first))
    evidence[at, 1] += np.add.reduceat(1 / (1 + np.exp(np.clip(-6 * margin, -50, 50))), first)
    evidence[at, 2] += np.diff(np.r_[first, len(rows)])


def no_evidence(texts: int) -> np.ndarray:
    return np.tile([-9.0, 0.0, 0.0], (texts, 1))


def _text_features(evidence: np.ndarray) -> np.ndarray:
    top, hits, total = evidence.T
    return np.c_[top, np.log(hits + 0.1), np.log1p(total), np.ones(len(top))]


def _distinct_words(text: str) -> list[bytes]:
    """The distinct fragments of a text as letter codes, in order."""
    letters, starts, _ = fragments(np.frombuffer(text.encode(), np.uint8))
    codes = letters.astype(np.uint8).tobytes()
    ends = [*starts[1:].tolist(), len(codes) - 1]
    return sorted({codes[a + 1 : b] for a, b in zip(starts.tolist(), ends, strict=True)})


@dataclass(frozen=True)
class _Bags:
    """Training texts as bags of distinct fragments, which are numbered over all texts."""

    words: list[bytes]
    rows: list[np.ndarray]
    toxic: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        parts = [self.words[i : i + 20_000] for i in range(0, len(self.words), 20_000)]
        return np.concatenate([_scores(*_framed(part), weights) for part in parts])


def _bags(texts: list[str], toxic: np.ndarray) -> _Bags:
    found = [_distinct_words(t or "") for t in texts]
    words = sorted({w for bag in found for w in bag})
    number = {w: i for i, w in enumerate(words)}
    return _Bags(words, [np.array([number[w] for w in bag], np.int64) for bag in found], toxic)


def _commoner(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How much commoner each subsequence is in toxic texts, from the texts of either class that have it."""
    rate = (seen + 0.5) / (texts[:, None] + 1.0)
    found = np.log(rate[1] / rate[0]).astype(np.float32)
    found[seen.sum(0) < 2] = 0
    return found


def _fit_weights(bags: _Bags, used: np.ndarray, guess: np.ndarray, landmarks: int, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Weights and bias from the texts in ``used``; ``guess`` weighs the first choice of fragments."""
    margin = bags.margins(guess)
    filled = [i for i in np.flatnonzero(used) if len(bags.rows[i])]
    own = np.unique(np.concatenate([bags.rows[i] for i in filled]))

    def worst(label: int, count: int) -> list[int]:
        """The most suspicious fragments of each text of a class."""
        rows = [bags.rows[i] for i in filled if bags.toxic[i] == label]
        picks = [r[np.argsort(-margin[r], kind="stable")[:count]] for r in rows]
        return np.unique(np.concatenate(picks)).tolist() if picks else []

    marks = set(rng.permutation(worst(1, 2))[: landmarks // 2].tolist())
    marks |= set(rng.permutation(worst(0, 1))[: landmarks // 4].tolist())
    marks |= set(rng.permutation(own)[: landmarks - len(marks)].tolist())
    chosen = [bags.words[int(i)] for i in sorted(marks)]
    square = _kernel(chosen, chosen).astype(float)
    values, vectors = np.linalg.eigh((square + square.T) / 2)
    good = values > 1e-4 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])

    rows, cols, vals = _features(*_framed(chosen))
    weights, bias = guess, 0.0
    for _ in range(TURNS):
        positive = worst(1, 1)
        negative = sorted({*worst(0, 3), *rng.permutation(own)[:4_000].tolist()} - set(worst(1, 3)))
        z = _kernel([bags.words[i] for i in [*positive, *negative]], chosen) @ whiten
        w = _squared_hinge(z, np.r_[np.ones(len(positive)), -np.ones(len(negative))], 10.0)
        pull = whiten @ w[:-1]
        weights = np.zeros(_SIZE, np.float32)
        np.add.at(weights, cols, pull[rows] * vals)
        bias = float(w[-1])
        margin = bags.margins(weights) + bias
    return weights, bias


def _probability_line(evidence: np.ndarray, y: np.ndarray) -> np.ndarray:
    """From a text's evidence to a probability, by logistic regression with balanced classes."""
    share = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    target = np.where(y == 1, 0.99, 0.01)
    x = _text_features(evidence)
    line = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        grad = x.T @ (share * (p - target)) + 1e-4 * line
        hess = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(line))
        step = np.linalg.solve(hess, grad)
        line -= step * min(1.0, 3 / np.abs(step).max())
    return line


def fit(texts: list[str], toxic: list[int], landmarks: int = LANDMARKS, seed: int = 7) -> ToxicityModel:
    """Fit on labelled texts. With one class only, the model gives every text that class's share.

    A class with fewer than two texts that have letters can't be left out in part; then one model is
    fitted on all texts.
    """
    y = np.asarray(toxic)
    bags = _bags(texts, y)
    filled = np.array([len(r) > 0 for r in bags.rows], bool)
    if not len(y) or y.min() == y.max() or not filled.any():
        share = (y.sum() + 0.5) / (len(y) + 1.0)
        return ToxicityModel(np.zeros(_SIZE, np.float32), 0.0, np.array([0, 0, 0, np.log(share / (1 - share))]))
    rng = np.random.default_rng(seed)
    parts = max(1, min(PARTS, *(int((filled & (y == label)).sum()) for label in (0, 1))))
    part = np.zeros(len(y), np.int64)
    for kind in (filled & (y == 0), filled & (y == 1), ~filled):
        part[kind] = rng.permutation(int(kind.sum())) % parts

    seen = np.zeros((parts, 2, _SIZE), np.float32)
    for rows, label, at in zip(bags.rows, y, part, strict=True):
        if len(rows):
            seen[at, label, np.unique(_features(*_framed([bags.words[i] for i in rows]))[1])] += 1
    whole = seen.sum(0)

    weights, bias = np.zeros(_SIZE, np.float32), 0.0
    for at in range(parts):
        used = part != at if parts > 1 else np.ones(len(y), bool)
        known = whole - seen[at] if parts > 1 else whole
        own, own_bias = _fit_weights(bags, used, _commoner(known, np.bincount(y[used], minlength=2)), landmarks, rng)
        weights += own / parts
        bias += own_bias / parts

    evidence = no_evidence(len(texts))
    for i, text in enumerate(texts):
        letters, starts, _ = fragments(np.frombuffer((text or "").encode(), np.uint8))
        if len(starts):
            add_evidence(evidence, np.full(len(starts), i), _scores(letters, starts, weights) + bias)
    return ToxicityModel(weights, bias, _probability_line(evidence, y))


def training_rows(docs: DataFrame, labels: DataFrame, id_col: str, max_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """A bounded, reproducible sample of labelled texts: up to ``max_texts`` of each class.

    The ids are drawn by hash first, so that only the drawn texts are read on the way to the driver.
    Of rows that share an id, the one with the smallest text is taken.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, "toxic")
    order = F.xxhash64(F.col(id_col).cast("string"), F.lit("toxicity"))
    drawn = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(order, id_col).limit(max_texts)
        drawn = part if drawn is None else drawn.unionByName(part)
    small = docs.where(F.length("text") <= MAX_TRAINING_CHARS).select(id_col, "text")
    # At most twice ``max_texts`` ids: small enough to send to every executor.
    found = small.join(F.broadcast(drawn), id_col)
    return found.groupBy(id_col, "toxic").agg(F.min("text").alias("text")).select("text", "toxic")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Fit a model on the labelled documents. Rows with a null text, id or label are left out."""
    rows = training_rows(docs, labels, id_col, max_texts).collect()
    rows.sort(key=lambda r: (r.text, r.toxic))
    return fit([r.text for r in rows], [r.toxic for r in rows])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``out_col``: the probability that the text is toxic.

    Every row is kept, repeated ones too, and whole texts are read, in slices that bound the memory
    of a task. A null, empty or letterless text scores 0. An existing column ``out_col`` is replaced.
    """
    docs = docs.drop(out_col)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = extended(docs, f"{out_col} double")

    def run(batches):
        model = sent.value
        for batch in batches:
            evidence = no_evidence(batch.num_rows)
            for data, owners, begins in text_slices(batch.column(batch.schema.get_field_index(text_col))):
                letters, starts, first = fragments(data)
                if len(starts):
                    rows = owners[np.searchsorted(begins, first, "right") - 1]
                    add_evidence(evidence, rows, model.margin(letters, starts))
            yield batch.append_column(out_col, pa.array(model.probability(evidence)))

    return docs.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score under ``threshold``, with the columns they came with."""
    out = free_name(docs, "toxicity")
    return score(docs, train(docs, labels), out_col=out).where(F.col(out) < threshold).drop(out)
