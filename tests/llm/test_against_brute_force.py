"""Each corpus operator against a plain computation over the same rows.

All texts and vectors here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import exact_dedup, licenses, mixing, near_duplicates, neighbours, packing, sharding, token_counts, token_files, toxicity
from turnstile.llm.tokens import vocabulary_path

WORDS = vocabulary_path("word_bpe_49k.json", os.environ.get("TOKENIZER_DIR"))
BYTES = vocabulary_path("byte_bpe_50k.json", os.environ.get("TOKENIZER_DIR"))
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, _text string"


def prose(rng, words):
    return " ".join(rng.choice(["sea", "stone", "river", "of", "the", "lantern", "Quiet", "orchard", "winter", "bird"]) + str(rng.randrange(60)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, a hot source, odd rows and columns of clashing names."""
    rng = random.Random(5)
    texts = [None, None, "", "", " \n\t ", "one", "one two three four", "é漢字 İx\n\n  Σας \x85 a\x1cb", "x\n <|endoftext|> y", "a" * 3000, " lead and trail "]
    base = [prose(rng, rng.randrange(5, 400)) for _ in range(60)]
    for text in base:
        texts.append(text)
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words = text.split(" ")
            for _ in range(rng.randrange(0, 3)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [base[0]] * 40 + [prose(rng, 9000)]
    rng.shuffle(texts)
    return [(i * 3, t, "en", rng.choice(["a", "a", "a", "b", None]), None, "s", "t") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def library(path):
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(path)
    made.no_truncation()
    return made


def test_token_files_return_every_id_in_order(spark, docs, rows, empty, tmp_path):
    token_files.write_token_files(docs, WORDS, 2, str(tmp_path / "files"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect())
    plain, start = library(WORDS), 0
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    for row, (_, text, *_rest) in zip(found, rows, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(empty, WORDS, 2, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("chunk, overlap", [(32_768, 512), (700, 200), (150, 100)])
def test_token_counts_are_the_library_s(docs, rows, chunk, overlap):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, BYTES, chunk=chunk, overlap=overlap).collect()}
    plain = library(BYTES)
    assert found == {r[0]: (len((r[1] or "").encode()), len(plain.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows}


def test_packing_keeps_every_token_once(docs, rows, empty):
    pieces = packing.pack(docs, WORDS, 1, length=256).collect()
    plain, sequences, parts = library(WORDS), defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        parts[p.doc_id].append(p)
    for held in sequences.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert 0 < at <= 256
    for key, text, *_ in rows:
        ids = b"".join(p.ids for p in sorted(parts[key], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in parts[key]} == {len(ids) // 4}
    assert sum(p.length for p in pieces) > 0.95 * 256 * len(sequences)
    assert packing.pack(empty, WORDS, 1).count() == 0


def test_cuts_have_the_least_cost():
    rng = np.random.default_rng(3)
    for _ in range(30):
        places = np.r_[0, np.cumsum(rng.integers(1, 9, 25))]
        harm, length = rng.integers(0, 6, len(places)).astype(float), 12
        best = [0.0] + [np.inf] * 25
        for j in range(1, 26):
            best[j] = min(best[i] + length - (places[j] - places[i]) + harm[j] for i in range(j) if places[j] - places[i] <= length)
        assert np.allclose(packing.choose_cuts(places, harm, length)[0], best)


def test_shards_are_a_balanced_reproducible_shuffle(docs, rows, empty):
    def placed(df):
        return {r.doc_id: (r.shard, r.slot) for r in sharding.shard_rows(df.select("doc_id"), 7, ["doc_id"], 3).collect()}

    found = placed(docs)
    assert found == placed(docs.repartition(5)) and len(found) == len(rows)
    slots = defaultdict(list)
    for shard, slot in found.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(empty.select("doc_id"), 7, ["doc_id"]).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000])
def test_every_number_has_one_place(spark, n):
    steps = sharding.longest_walk(spark, n, 9)
    found = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, 9, steps)).collect()]
    assert sorted(found) == list(range(n))


def test_exact_groups(docs, rows, empty):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[text or ""].append(key)
    expected = {k: (max(g), len(g), k == max(g), hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for k in g}
    found = exact_dedup.duplicate_groups(docs)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in found.collect()} == expected
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_index_forgets_deleted_texts(spark):
    rows = exact_dedup.digests(spark.createDataFrame([(i, f"text {i % 300}") for i in range(600)], "doc_id bigint, text string"))
    index = exact_dedup.update_index(rows, buckets=2)
    gone = rows.where("doc_id < 100").select("digest")
    later = exact_dedup.update_index(rows.where("doc_id = 5"), index=index, deleted=gone, buckets=2)
    assert exact_dedup.stored_texts(index).count() == 300
    assert exact_dedup.stored_texts(later).agg(F.count("*"), F.sum("group_size")).first() == (201, 401)


def test_cuckoo_filter_knows_what_is_live():
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(4000)]
    made = exact_dedup.CuckooFilter(2048)
    assert all(map(made.add, keys[:3000])) and all(k in made for k in keys[:3000])
    for key in keys[:1500]:
        made.discard(key)
    assert all(k in made for k in keys[1500:3000]) and sum(k in made for k in keys[3000:]) < 10


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_are_all_found(docs, rows, empty):
    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(k for k in sets if sets[k])
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    expected = {k: (len(s), find(k)) for k, s in sets.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()} == expected
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in expected.values()})
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_large_family_is_led_block_by_block(spark, monkeypatch):
    rng, plain = random.Random(6), near_duplicates._leader_pairs
    base = prose(rng, 200).split(" ")
    texts = [" ".join(base), *(" ".join([*base[:at], f"changed{i}", *base[at + 1 :]]) for i in range(300) for at in [rng.randrange(200)])]

    def bounded(rows, threshold):
        assert len(rows) <= 100
        return plain(rows, threshold)

    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 50)
    monkeypatch.setattr(near_duplicates, "_leader_pairs", bounded)
    docs = spark.createDataFrame([*enumerate(texts), (900, prose(rng, 200))], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 900: 900}


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3000, 16))
    x[::7] = x[0]
    x[1::11] *= 3
    bad = [(9001, None), (9002, [0.0] * 16), (9003, [None] + [1.0] * 15), (9004, [float("nan")] * 16), (9005, [1.0])]
    vectors = spark.createDataFrame([*enumerate(x.tolist()), *bad], "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in sorted(neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 10).collect(), key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    assert sorted(found) == list(range(0, 3000, 50))
    for q, got in found.items():
        score = x @ x[q]
        score[q] = -np.inf
        least = np.sort(score)[-10]
        hits += sum(s >= least - 1e-9 for _, s in got)
        assert np.allclose([score[i] for i, _ in got], [s for _, s in got]) and len({i for i, _ in got}) == 10
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
    few = neighbours.nearest(vectors.where("vec_id < 4"), vectors.where("vec_id = 2"), 10)
    assert few.count() == 3


def test_neighbours_of_queries_unlike_most_vectors(spark):
    """Nearly all vectors are copies of a few, and the queries are not."""
    rng = np.random.default_rng(1)
    x = rng.standard_normal((20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    copied = (rng.random(len(x)) < 0.97) & (np.arange(len(x)) % 50 > 0)
    x[copied] = x[rng.integers(1, 50, copied.sum())]
    vectors = spark.createDataFrame(enumerate(x.tolist()), "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 20).collect():
        found[r.query_id].append(r.score)
    scores = x[::50] @ x.T
    scores[np.arange(400), np.arange(0, 20_000, 50)] = -np.inf
    least = np.sort(scores, axis=1)[:, -20]
    assert sum(s >= least[q // 50] - 1e-9 for q, got in found.items() for s in got) >= 0.9 * 20 * 400


def test_sources_reach_their_weights(spark, docs, rows):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"), F.lit(1).alias("copy"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix(many, weights)
    share = {r.source: r["count"] / 20_000 for r in mixed.groupBy("source").count().collect()}
    assert abs(share["big"] - 0.25) < 0.02 and abs(share["small"] - 0.5) < 0.03 and abs(share[None] - 0.25) < 0.03
    assert mixed.columns == many.columns
    counts = Counter(r.doc_id for r in mixed.where("source = 'small'").collect())
    assert abs(sum(n == 1 for n in counts.values()) / 4000 - 2.5 * np.exp(-2.5)) < 0.03
    assert mixing.mix(docs, mixing.tempered_weights(docs, 0.5)).where("source is null").count() > 0
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.range(9_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("a").alias("source"))
    unnamed = mixing.mix(docs, mixing.tempered_weights(docs, 0.5)).where("doc_id is null")
    assert abs(unnamed.count() / 3_000 - 1) < 0.1
    assert abs(unnamed.select("text").distinct().count() / 3_000 - (1 - np.exp(-1))) < 0.05


def test_poisson_steps_of_a_large_mean():
    steps = mixing.poisson_steps(2000.0)
    assert abs(steps[2000] - 0.5) < 0.02 and abs(steps[-1] - 1) < 1e-9 and mixing.poisson_steps(0.0) == [1.0]


def test_license_notices(docs, rows, spark):
    texts = ["Some story.\nLicensed under the Apache Licence, Version 2.0\nThe end.", "This work is licensed under the GNU General\nPublic License, version 3.", "No licence here.", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(x.license, texts[r.doc_id][x.start :][: x.length].split()[0]) for x in r.licenses] for r in licenses.find_licenses(df).collect()}
    assert found == {0: [("Apache-2.0", "Licensed")], 1: [("GPL-3.0", "This")], 2: [], 3: []}
    assert all(not r.licenses for r in licenses.find_licenses(docs).collect())


def found_names(text):
    made = licenses.Templates(licenses.known_templates(), licenses.THRESHOLD)
    return [(h["license"], text[h["start"] :][: h["length"]]) for h in licenses.notices(text, made)]


@pytest.mark.parametrize(
    "name, text",
    [
        ("MIT", "The MIT License (MIT)"),
        ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
        ("CC-BY-SA-4.0", "This book is under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("MPL-2.0", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"),
        ("GPL-2.0", "# Lantern is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n#\n# Lantern is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied warranty of\n# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n# GNU General Public License for more details."),
    ],
)
def test_standard_wordings_name_their_license(name, text):
    assert [n for n, _ in found_names(text)] == [name]


def test_license_texts_are_found_whole_across_paragraphs():
    """The story around the licence texts is made up, and so is the holder's name."""
    texts = {name: given[-1] for name, given in licenses.known_templates().items() if len(given[-1]) > 1000}
    assert {"MIT", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC-BY-4.0", "CC0-1.0"} <= texts.keys()
    for name, text in texts.items():
        changed = text.replace("COPYRIGHT HOLDER", "LANTERN COMPANY").replace("\n", "\n\n")
        found = found_names(f"The story ends here.\n\n{changed}\n\nAll names are invented.")
        assert [n for n, _ in found] == [name] and len(found[0][1]) > 0.9 * len(changed.strip())


def test_notice_inside_a_longer_line():
    text = "The story ends here, and it was a good one. Released under the MIT License. All names are invented."
    assert found_names(text) == [("MIT", "Released under the MIT License.")]
    inside = "The story ends here and is " + text[44:74].lower() + " like all others, however long this line may become"
    assert found_names(inside) == [("MIT", "released under the mit license")]
    assert found_names("They read the MIT License on the train and fell asleep.") == []


def test_size_bounds_lose_no_license():
    rng, made = random.Random(2), licenses.Templates(licenses.NOTICES, 0.6)
    for _ in range(300):
        words = rng.choice(list(licenses.NOTICES.values())).split()
        passage = " ".join(w for w in words if rng.random() < 0.85)
        pairs = licenses.word_pairs(passage)
        dice = [2 * len(pairs & t) / max(len(pairs) + len(t), 1) for t in made.pairs.values()]
        found = made.best(passage)
        assert (found[1] if found else 0) == (max(dice) if max(dice) >= 0.6 else 0)


def test_toxicity_on_held_out_texts(spark, docs):
    """Insults here are invented stems with gaps and inserted signs."""
    rng = random.Random(4)

    def text(toxic):
        words = prose(rng, rng.randrange(20, 200)).split(" ")
        for _ in range(rng.randrange(1, 4) if toxic else 0):
            stem = rng.choice(["grobnik", "zulfaker"])
            at = rng.randrange(2, len(stem) - 1)
            words[rng.randrange(len(words))] = rng.choice([stem, stem + "en", stem[:at] + "." + stem[at:], " ".join(stem), stem[:at] + "x" + stem[at:]])
        return " ".join(words)

    labels = [(i, int(rng.random() < 0.3)) for i in range(900)]
    held = [(i, text(t)) for i, t in labels]
    df = spark.createDataFrame([*held, (901, None), (902, "")], "doc_id bigint, text string")
    known = spark.createDataFrame([*[x for x in labels if x[0] < 600], (None, 1), (5000, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(df, toxicity.train(df, known)).collect()}
    right = [(scores[i] >= toxicity.THRESHOLD) == bool(t) for i, t in labels if i >= 600]
    assert sum(right) / len(right) > 0.95 and scores[901] == scores[902] == 0
    clean = toxicity.without_toxic(df, known)
    assert clean.columns == df.columns and clean.where("doc_id > 900").count() == 2
    assert toxicity.score(docs, toxicity.train(docs, known.limit(0)), out_col="score").count() == docs.count()


def test_toxicity_tells_letters_of_other_scripts_apart():
    """The labelled texts are made up; one Russian word stands for an insult, the other means hand."""
    rng = random.Random(9)
    texts = [f"{prose(rng, 20)} {word} {prose(rng, 20)}" for word in ["сука", "рука"] * 150]
    model = toxicity.fit(texts, [1, 0] * 150)

    def margin(word):
        letters, starts, _ = toxicity.fragments(np.frombuffer(word.encode(), np.uint8))
        return model.margin(letters, starts)[0]

    assert margin("сука") > 0 > margin("рука") and margin("СУКА") == margin("сука")


def test_long_words_and_texts_are_whole():
    from turnstile.llm import shingles as module

    rng = random.Random(8)
    words = [prose(rng, 1) if rng.random() < 0.999 else "z" * rng.randrange(100_000, 400_000) for _ in range(60_000)]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    hashes = module.word_hashes(data)
    assert len(hashes) == len(words) and len(set(hashes.tolist())) == len({w.lower() for w in words})
    assert zlib.crc32(hashes.tobytes()) == zlib.crc32(module.word_hashes(data).tobytes())


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_words_have_the_ids_that_whole_texts_give(path):
    from turnstile.llm.tokens import encoder, read_tokenizer

    made, plain = encoder(read_tokenizer(path)), library(path)
    texts = ["Stone, stone. STONE$$$ É́a İx Σας Straße, it's we'll.. a_b x$$$'s ŉ ſtone ÇA-VA 12a, b12", "a, ,a\n,a\t,a  ,a . .", "", ",", "Ünder..., ünder... Ünder"]
    for text in [*texts, *reversed(texts)]:
        assert np.frombuffer(made.ids(text), made.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert made.merges
