"""The corpus pipeline on odd tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from turnstile.llm import exact_dedup, near_duplicates

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _id string, steps string, own_key string, digest string"
LABELS = "doc_id bigint, quality int, toxic int"


def prose(rng, words=60):
    return " ".join(rng.choice(["sea", "stone", "river", "lantern", "orchard", "winter"]) + rng.choice("abcdefgh") for _ in range(words))


def row(doc_id, text):
    return (doc_id, text, "en", "web", None, "a", "b", "c", "d")


@pytest.fixture(scope="module")
def rows():
    """Plain texts, near copies with and without an id, repeated rows, empty texts and a toxic half."""
    rng = random.Random(3)
    plain = [prose(rng) for _ in range(40)]
    found = [row(i, text) for i, text in enumerate(plain)]
    found += [row(None, plain[0] + " once"), row(None, plain[1] + " more")]
    lone = prose(rng)
    found += [row(None, lone + " here"), row(None, lone + " there"), row(None, lone + " there")]
    found += [found[5], found[5], row(100, None), row(101, ""), row(None, None)]
    return found + [row(200 + i, prose(rng, 20) + " you grobnak " + prose(rng, 20)) for i in range(40)]


def test_one_near_copy_stays_with_or_without_ids(spark, rows):
    docs = spark.createDataFrame(rows[:45], COLUMNS)
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == list(range(40))
    assert len([r for r in found if r.doc_id is None]) == 1


def test_one_exact_copy_stays_with_all_its_columns(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    found = exact_dedup.without_copies(docs)
    assert found.columns == docs.columns
    assert sorted(r.text or "" for r in found.collect()) == sorted({r[1] or "" for r in rows})


def test_pipeline_runs_over_odd_rows_and_over_none(spark, rows, tmp_path):
    labels = [(i, 1, 0) for i in range(40)] + [(200 + i, 1, 1) for i in range(40)]
    for name, docs, marks in (("odd", rows, labels), ("none", [], [])):
        folder = tmp_path / name
        spark.createDataFrame(docs, COLUMNS).write.parquet(str(folder / "documents.parquet"))
        spark.createDataFrame(marks, LABELS).write.parquet(str(folder / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()
    ids = {p.doc_id for p in pieces if p.doc_id is not None}
    assert len(ids & set(range(40))) > 15 and len(ids & set(range(200, 240))) <= 2
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
