"""Staging, publishing, the full refresh and partitioned storage."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tests.compare import duckdb_over, same_rows
from turnstile.plans import publish, reports, star, star_sql
from turnstile.sources.feeds import FeedPaths


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_refresh_publishes_contract_counts_and_reruns_identically(spark, folder_001):
    feeds = FeedPaths.in_folder(folder_001)
    location = f"{fresh('tables-')}/refresh_db"
    first = publish.star_refresh(spark, feeds, fresh("run-"), "refresh_db", location).collect()
    expected = duckdb_over(folder_001).execute(star_sql.STAR_TABLE_COUNTS_SQL).fetchall()
    same_rows([tuple(r) for r in first], expected, ordered=True)
    before = {n: spark.table(f"refresh_db.{n}").collect() for n in publish.LOAD_ORDER}
    second = publish.star_refresh(spark, feeds, fresh("run-"), "refresh_db", location).collect()
    assert [tuple(r) for r in second] == [tuple(r) for r in first]
    for name in publish.LOAD_ORDER:
        after = spark.table(f"refresh_db.{name}")
        assert after.count() == len(before[name])
        assert after.exceptAll(spark.createDataFrame(before[name], after.schema)).count() == 0


def test_staged_tables_round_trip_exactly(spark, folder_001):
    feeds = FeedPaths.in_folder(folder_001)
    run = fresh("run-")
    publish.stage_weather(spark, feeds, f"{run}/weather")
    build = publish.star_build(spark, feeds, f"{run}/weather", f"{run}/star")
    lazy = star.build_star(spark, feeds)
    for name, df in lazy.tables().items():
        staged = build.load(spark, name)
        assert staged.columns == df.columns
        assert staged.exceptAll(df).count() == 0 and df.exceptAll(staged).count() == 0
    audit = spark.read.parquet(build.audit_path("feed_row_audit"))
    for r in audit.collect():
        assert r.rows_in == r.rows_dropped + r.rows_out


def test_published_fact_is_range_clustered(spark, folder_001):
    feeds = FeedPaths.in_folder(folder_001)
    run = fresh("run-")
    publish.stage_weather(spark, feeds, f"{run}/weather")
    build = publish.star_build(spark, feeds, f"{run}/weather", f"{run}/star")
    location = f"{fresh('tables-')}/clustered_db"
    publish.star_publish(spark, build, "clustered_db", location, partitions=4)
    fact = spark.table("clustered_db.fact_ticket_sales")
    spans = (
        fact.withColumn("file", F.input_file_name())
        .groupBy("file")
        .agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    for a, b in zip(spans, spans[1:]):
        assert a.hi <= b.lo


def test_a_rerun_swaps_in_a_new_version_and_keeps_the_old_one_readable(spark, folder_001):
    from turnstile.sources.sinks import swap_in_table

    root = f"{fresh('tables-')}/versions"
    first = swap_in_table(spark.range(3), "default.versioned", root)
    old_reader = spark.table("default.versioned")
    second = swap_in_table(spark.range(5), "default.versioned", root)
    assert first != second
    assert spark.table("default.versioned").count() == 5
    assert spark.read.parquet(first).count() == 3
    assert old_reader.count() in (3, 5)


def test_no_weather_means_nothing_is_staged(spark, folder_001, tmp_path):
    # Made-up lookup whose stations never report.
    stations = spark.createDataFrame([("Nowhere", "ZZ999")], "city string, station_id string")
    path = tmp_path / "stations.parquet"
    stations.write.parquet(str(path))
    feeds = FeedPaths.in_folder(folder_001)
    feeds = FeedPaths(feeds.tickets, feeds.sections, feeds.weather_obs, str(path))
    target = tmp_path / "weather"
    with pytest.raises(publish.NoWeatherError):
        publish.stage_weather(spark, feeds, str(target))
    assert not target.exists()


def test_publish_tries_every_table_then_fails(spark, folder_001):
    feeds = FeedPaths.in_folder(folder_001)
    run = fresh("run-")
    publish.stage_weather(spark, feeds, f"{run}/weather")
    build = publish.star_build(spark, feeds, f"{run}/weather", f"{run}/star")
    location = f"{fresh('tables-')}/broken_db"
    publish.star_publish(spark, build, "broken_db", location)
    files = {t: sorted(spark.table(f"broken_db.{t}").inputFiles()) for t in publish.LOAD_ORDER}
    broken = publish.StarBuild(build.folder)
    original = publish.STAR_SCHEMAS["dim_channel"]
    # A declared schema that disagrees with the staged header makes that one load fail.
    publish.STAR_SCHEMAS["dim_channel"] = StructType(
        [*original.fields, StructField("unexpected", StringType())]
    )
    try:
        with pytest.raises(publish.PublishError) as err:
            publish.star_publish(spark, broken, "broken_db", location)
    finally:
        publish.STAR_SCHEMAS["dim_channel"] = original
    statuses = err.value.statuses
    assert [t for t, _, _ in statuses] == list(publish.LOAD_ORDER)
    assert [s for t, _, s in statuses if t == "dim_channel"] == ["failed"]
    assert all(s == "loaded" for t, _, s in statuses if t != "dim_channel")
    assert list(err.value.reasons) == ["dim_channel"] and "dim_channel: " in str(err.value)
    published = publish.published_star(spark, "broken_db").tables()
    for table, before in files.items():
        assert sorted(spark.table(f"broken_db.{table}").inputFiles()) == before
        assert sorted(published[table].inputFiles()) == before


def test_report_suite_keeps_reports_and_previews(spark, folder_001):
    feeds = FeedPaths.in_folder(folder_001)
    location = f"{fresh('tables-')}/suite_db"
    publish.star_refresh(spark, feeds, fresh("run-"), "suite_db", location)
    counts = {r.report: r.row_count for r in publish.report_suite(spark, "suite_db", location).collect()}
    assert set(counts) == set(reports.STANDARD_REPORTS)
    for name, n in counts.items():
        preview = spark.table(f"suite_db.preview_{name}").count()
        assert preview == min(n, reports.PREVIEW_ROWS[name])


def test_year_partitions_hold_every_fact_row(spark, folder_001):
    fact = star.build_star(spark, FeedPaths.in_folder(folder_001)).fact_ticket_sales
    path = f"{fresh('run-')}/by_year"
    counts = publish.fact_year_partition_write(spark, fact, path)
    assert counts.agg(F.sum("fact_rows")).first()[0] == fact.count()
    back = spark.read.parquet(path).drop("year")
    assert back.exceptAll(fact).count() == 0
    one_year = spark.read.parquet(path).where("year = 2024")
    assert "PartitionFilters: [isnotnull(year" in one_year._jdf.queryExecution().executedPlan().toString()


def test_a_stop_at_any_step_leaves_all_names_on_one_build(spark, folder_001, monkeypatch):
    feeds = FeedPaths.in_folder(folder_001)
    run = fresh("run-")
    publish.stage_weather(spark, feeds, f"{run}/weather")
    build = publish.star_build(spark, feeds, f"{run}/weather", f"{run}/star")
    location = f"{fresh('tables-')}/stopped_db"

    def shown():
        """The folders of builds that the six names read."""
        seen = set()
        for name in publish.LOAD_ORDER:
            files = spark.table(f"stopped_db.{name}").select(F.input_file_name().alias("f")).distinct().collect()
            seen |= {r.f.split("build=")[1].split("/")[0] for r in files}
        return seen

    publish.star_publish(spark, build, "stopped_db", location)
    first = shown()
    assert len(first) == 1
    add_version, calls = publish._add_version, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 4:
            raise KeyboardInterrupt
        add_version(*args)

    def stopped(*_):
        raise KeyboardInterrupt

    for step, stop in (("_add_version", stopping), ("swap_in_table", stopped)):
        with monkeypatch.context() as patch:
            patch.setattr(publish, step, stop)
            with pytest.raises(KeyboardInterrupt):
                publish.star_publish(spark, build, "stopped_db", location)
        assert shown() == first
    publish.star_publish(spark, build, "stopped_db", location)
    assert len(shown()) == 1
    assert shown() != first


def test_the_staged_fact_is_parsed_once_while_it_is_clustered(spark, folder_001, monkeypatch):
    feeds = FeedPaths.in_folder(folder_001)
    run = fresh("run-")
    publish.stage_weather(spark, feeds, f"{run}/weather")
    build = publish.star_build(spark, feeds, f"{run}/weather", f"{run}/star")
    given = []
    cluster = publish.clustered

    def noted(df, *args):
        given.append((df, df.storageLevel.useDisk))
        return cluster(df, *args)

    monkeypatch.setattr(publish, "clustered", noted)
    publish.star_publish(spark, build, "parsed_once_db", f"{fresh('tables-')}/parsed_once_db")
    assert [stored for _, stored in given] == [True]
    assert not given[0][0].storageLevel.useDisk
