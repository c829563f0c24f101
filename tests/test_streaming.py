"""Streams reach exactly the batch results and resume after a stop without repeats."""

import tempfile

import pytest
from pyspark.sql import functions as F

from turnstile.plans import clean, reports, star
from turnstile.sources.feeds import FeedPaths, read_sections, read_stations, read_tickets
from turnstile.streaming import clean_ticket_stream, event_sales_stream, weather_dimension_stream
from turnstile.streaming.sinks import exact_glob


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landing(spark, folder_001):
    """The ticket table split into several export files, the first three landed early."""
    raw = spark.read.parquet(FeedPaths.in_folder(folder_001).tickets)
    root = tempfile.mkdtemp(prefix="landing-")
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    cut = [files[len(files) * i // 5] for i in range(1, 5)]
    bins = F.when(F.col("src_file") < cut[0], 0)
    for i, c in enumerate(cut[1:], start=1):
        bins = bins.when(F.col("src_file") < c, i)
    parts = raw.withColumn("part", bins.otherwise(4))
    for i in range(5):
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{root}/staging/{i}")
    return root


def _land(spark, root, i):
    spark.read.parquet(f"{root}/staging/{i}").coalesce(1).write.mode("append").parquet(f"{root}/in")


def test_clean_stream_resumes_without_loss_or_repeats(spark, folder_001, landing):
    out = tempfile.mkdtemp(prefix="stream-")
    for i in range(3):
        _land(spark, landing, i)
    clean_ticket_stream(spark, f"{landing}/in", out, files_per_trigger=1)
    for i in range(3, 5):
        _land(spark, landing, i)
    cleaned, dropped = clean_ticket_stream(spark, f"{landing}/in", out, files_per_trigger=1)
    raw = read_tickets(spark, FeedPaths.in_folder(folder_001).tickets)
    assert same(cleaned, clean.clean_tickets(raw))
    assert same(dropped, clean.ticket_quarantine(raw))


def test_event_sales_stream_equals_batch_summary(spark, folder_001):
    f = FeedPaths.in_folder(folder_001)
    sections = clean.clean_sections(read_sections(spark, f.sections))
    out = tempfile.mkdtemp(prefix="stream-")
    got = event_sales_stream(spark, exact_glob(f.tickets), sections, star.dim_venue(sections), out)
    want = reports.event_sales_summary(star.build_star(spark, f))
    r = lambda df: df.withColumn("total_spend", F.round("total_spend", 6))
    assert same(r(got), r(want))


def test_weather_stream_equals_batch_dimension(spark, folder_001):
    f = FeedPaths.in_folder(folder_001)
    out = tempfile.mkdtemp(prefix="stream-")
    got = weather_dimension_stream(spark, exact_glob(f.weather_obs), read_stations(spark, f.stations), out)
    want = star.build_star(spark, f).dim_weather
    assert same(got, want)
