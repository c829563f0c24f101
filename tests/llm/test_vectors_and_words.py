"""Whitening, near copies among vectors, spelling variants and repeated rows in mixing.

All vectors and words here are made up for the tests.
"""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import caps, mixing, spelling, vectors, whitening
from turnstile.llm.spectra import Spectra

VECTORS = "vec_id bigint, embedding array<float>, label int, digest string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x") for i, v, label in rows], VECTORS).repartition(3)


def test_row_by_row_spectrum_equals_the_whole_scatter():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((60, 7)) * 50 + 1000
    rows[10:20], rows[:, 3] = rows[0], rows[:, 2]
    spectra = Spectra.empty(4, 7)
    for at in range(0, 60, 4):
        spectra.add_rows(rows[at : at + 4])
    whole = spectra.combined()
    away = rows - rows.mean(axis=0)
    rebuilt = whole.vectors[0] * whole.values[0] @ whole.vectors[0].T
    assert whole.n[0] == 60
    assert np.allclose(rebuilt, away.T @ away, atol=1e-8)


def test_whitened_rows_are_uncorrelated_and_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = np.round(rng.standard_normal((300, 6)) * [9, 7, 5, 3, 2, 0] * 100).astype(np.float32)
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (902, [math.nan] * 6, 1), (903, [math.inf] + [0.0] * 5, 1)]
    usable = vectors.usable(table(spark, [*((i, r.tolist(), 1) for i, r in enumerate(rows)), *odd]), "embedding")
    model = whitening.fit(usable)
    white = whitening.whiten(usable, model)
    found = {r.vec_id: r.whitened for r in white.collect()}
    values, directions = np.linalg.eigh(np.cov(rows.astype(float).T, bias=True))
    expected = (rows - rows.mean(axis=0, dtype=float)) @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
    assert sorted(found) == list(range(300))
    assert np.allclose(np.abs([found[i] for i in range(300)]), np.abs(expected), atol=1e-6)
    assert whitening.identity_error(white) < 1e-9


def test_no_rows_have_no_whitening(spark):
    empty = vectors.usable(table(spark, []), "embedding")
    assert whitening.fit(empty) is None
    assert whitening.whiten(empty, None).count() == 0


@pytest.mark.parametrize("crowd", [8, caps.CROWD])
def test_near_copies_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(caps, "CROWD", crowd)
    rng = np.random.default_rng(4)
    rows = []
    for group in range(40):
        centre = rng.standard_normal(16)
        for _ in range(60 if group < 2 else rng.integers(1, 5)):
            rows.append((len(rows) * 3, (centre + rng.standard_normal(16) * 0.14).tolist(), int(group % 2)))
    rows += [(5000 + i, rows[0][1], 0) for i in range(30)] + [(6000, rows[0][1], 1), (6001, rows[0][1], None), (6002, None, 0), (6003, [0.0] * 16, 0), (6004, [math.nan] * 16, 0)]
    found = {r.vec_id: r for r in caps.near_copies(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    ids = [i for i, _, _ in rows]
    unit = np.array([np.zeros(16) if v is None or math.isnan(v[0]) or not any(v) or label is None else np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for _, v, label in rows])
    linked = (unit @ unit.T >= caps.LIKENESS) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    for _ in ids:
        component = np.minimum(component, np.where(linked, component, 10**9).min(axis=1))
    for i, links, least in zip(ids, linked.sum(axis=1), component, strict=True):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links, least, i == least)


def test_near_copies_of_nothing(spark):
    assert caps.near_copies(table(spark, [])).count() == 0


def apart_by_one(a, b):
    longer, shorter = max(a, b, key=len), min(a, b, key=len)
    if len(longer) == len(shorter):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:k] + longer[k + 1 :] == shorter for k in range(len(longer)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(6)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randrange(5, 8))): rng.choice([3, 4, 9, 40, 40, 200]) for _ in range(400)}
    rows = [*words.items(), (None, 5), ("nocount", None), ("aaaaaaaaaa" * 300, 3), ("aaaaaaaaaa" * 300 + "b", 9)]
    words |= {w: n for w, n in rows[-2:]}
    found = {r.word: r for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()}
    assert set(found) == set(words)
    forms = {}
    for word, n in words.items():
        near = [v for v in words if v != word and abs(len(v) - len(word)) < 2 and apart_by_one(v, word)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word])
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_words_are_counted_in_whole_texts(spark):
    texts = [("Straße, STRASSE straße's ÉCOLE école x1abcdefx",), (None,), ("",), ("word-word " * 5000,), ("strasse",)]
    found = spelling.count_words(spark.createDataFrame(texts, "text string"), least_length=4, least_count=1)
    # Only A to Z are put in lower case.
    assert {r.word: r.n for r in found.collect()} == {"straße": 2, "strasse": 2, "École": 1, "école": 1, "abcdefx": 1, "word": 10_000}


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = spark.range(3000).select(F.lit(7).alias("doc_id"), F.lit("same").alias("text"), F.lit("a").alias("source"), F.lit(1).alias("steps")).repartition(4)
    mixed = mixing.mix(docs, mixing.tempered_weights(docs, 1.0))
    assert mixed.columns == ["doc_id", "text", "source", "steps", "copy"]
    assert 2700 < mixed.count() < 3300
