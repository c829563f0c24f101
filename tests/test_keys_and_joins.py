"""Dense ids, first rows and skew-safe joins against brute-force versions."""

import random

from pyspark.sql import functions as F

from turnstile.operators.joins import bounded_broadcast, hot_keys, salted_join
from turnstile.operators.keys import dense_ids, first_appearance, keep_first, line_bucket


def _lines(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One account holds about a third of the lines; file names sort like their dates.
        acct = "A1" if rnd.random() < 0.33 else f"A{rnd.randint(2, 400)}"
        # (file, line) is unique, as for export lines; line numbers are shuffled across files.
        rows.append((f"f_{rnd.randint(1, 40):03d}", (i * 7919) % n + 2, acct))
    return spark.createDataFrame(rows, "src_file string, line_no bigint, acct_id string")


def test_dense_ids_follow_first_appearance_under_any_partitioning(spark):
    lines = _lines(spark)
    rows = lines.collect()
    first = {}
    for f, n, a in sorted(rows, key=lambda r: (r[0], r[1])):
        first.setdefault(a, (f, n))
    expected = {a: i + 1 for i, (a, _) in enumerate(sorted(first.items(), key=lambda kv: kv[1]))}
    for parts in (1, 3, 11):
        members = first_appearance(lines.repartition(parts), ["acct_id"], ["src_file", "line_no"])
        ids = dense_ids(members, ["src_file", "line_no"], "id", line_bucket("line_no", 64, "src_file"))
        got = {r.acct_id: r.id for r in ids.collect()}
        assert got == expected


def test_dense_ids_with_offset_and_numeric_buckets(spark):
    df = spark.createDataFrame([(n,) for n in [5, 900, 17, 3, 44, 1000, 250]], "line_no bigint")
    got = dense_ids(df, ["line_no"], "id", line_bucket("line_no", 100), offset=10).orderBy("line_no")
    assert [(r.line_no, r.id) for r in got.collect()] == [
        (3, 11), (5, 12), (17, 13), (44, 14), (250, 15), (900, 16), (1000, 17)
    ]


def test_keep_first_keeps_whole_smallest_row(spark):
    rows = [("d1", "x", 5, 1.0), ("d1", "x", 2, None), ("d1", "y", 9, 3.0), ("d1", "x", 7, 4.0)]
    df = spark.createDataFrame(rows, "event_date string, city string, line_no bigint, t double")
    got = sorted(tuple(r) for r in keep_first(df, ["event_date", "city"], "line_no").collect())
    assert got == [("d1", "x", 2, None), ("d1", "y", 9, 3.0)]


def test_salted_join_equals_plain_join(spark):
    lines = _lines(spark)
    dim = lines.select("acct_id").distinct().withColumn("customer_id", F.xxhash64("acct_id"))
    counts = lines.groupBy("acct_id").agg(F.count(F.lit(1)).alias("lines"))
    hot = hot_keys(counts, "acct_id", "lines", max_hot=8)
    assert [r.acct_id for r in hot.collect()] == ["A1"]
    salted = salted_join(lines, dim, "acct_id", hot, ["src_file", "line_no"], 5, "left")
    plain = lines.join(dim, "acct_id", "left")
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_hot_keys_never_exceed_their_bound(spark):
    counts = spark.createDataFrame([(f"k{i}", 1) for i in range(100)], "k string, n bigint")
    assert hot_keys(counts, "k", "n", max_hot=100).count() == 100
    assert hot_keys(counts, "k", "n", max_hot=10).count() == 0


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(10)
    big = spark.range(1000)
    plan_small = small.join(bounded_broadcast(small, 100), "id")._jdf.queryExecution().analyzed().toString()
    plan_big = big.join(bounded_broadcast(big, 100), "id")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan_small.lower()
    assert "broadcast" not in plan_big.lower()
