"""Staging, building and publishing the star, and the nightly full refresh.

The refresh runs in three steps, each reading what the previous one wrote:

1. ``stage_weather`` writes the listed stations' observations as a CSV folder, and refuses to
   write anything when no listed station delivered a row;
2. ``star_build`` cleans the feeds, audits them, and writes the six star tables as CSV folders.
   The dimensions are written first and read back before the fact is keyed against them, which
   cuts the lineage (a lost executor recomputes from files, not from the raw feeds) and
   guarantees that the fact carries exactly the staged ids;
3. ``star_publish`` loads each staged folder with its declared schema into a new version of its
   table and counts its rows. The six table names are views over all versions that show the build
   named in one record. Only if all six versions are there is that record switched, in one step, so
   the six names never show two builds, wherever a publish stops.

Every run stages into a new folder, so a table is never overwritten while it is being read, and
a rerun after a stop at any point simply starts again from the raw feeds.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from turnstile.plans import audits, clean, reports, star
from turnstile.plans.weather import (
    DEFAULT_END,
    DEFAULT_START,
    STAGED_WEATHER_COLUMNS,
    station_coverage,
    weather_fetch,
)
from turnstile.sources.feeds import (
    WEATHER_MEASURES,
    FeedPaths,
    read_sections,
    read_stations,
    read_tickets,
    read_weather_obs,
)
from turnstile.sources.sinks import (
    clustered,
    csv_sink,
    partitioned_write,
    swap_in_table,
    typed_load,
    write_version,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


STAGED_WEATHER_SCHEMA = _schema(
    ("line_no", LongType()),
    ("time", StringType()),
    *[(m, StringType()) for m in WEATHER_MEASURES],
    ("city", StringType()),
)

# Declared schemas of the six star tables, in load order.
STAR_SCHEMAS: dict[str, StructType] = {
    "dim_venue": _schema(
        ("event_date", DateType()),
        ("section", StringType()),
        ("home_city", StringType()),
        ("section_capacity", LongType()),
        ("venue_id", LongType()),
    ),
    "dim_weather": _schema(
        ("event_date", DateType()),
        *[(m, DoubleType()) for m in clean.CLEAN_MEASURES],
        ("city", StringType()),
        ("weather_id", LongType()),
    ),
    "dim_date": _schema(
        ("event_date", DateType()),
        ("date_id", IntegerType()),
        ("day", IntegerType()),
        ("month", IntegerType()),
        ("month_name", StringType()),
        ("year", IntegerType()),
        ("weekday", IntegerType()),
        ("weekday_name", StringType()),
        ("is_weekend", IntegerType()),
        ("week_of_year", IntegerType()),
    ),
    "dim_channel": _schema(("purchase_channel", StringType()), ("channel_id", LongType())),
    "dim_customer": _schema(("acct_id", StringType()), ("customer_id", LongType())),
    "fact_ticket_sales": _schema(
        ("event_date", DateType()),
        ("date_id", IntegerType()),
        ("venue_id", LongType()),
        ("customer_id", LongType()),
        ("channel_id", LongType()),
        ("weather_id", LongType()),
        ("num_tickets", LongType()),
        ("ticket_price", DoubleType()),
        ("total_spend", DoubleType()),
    ),
}
LOAD_ORDER = tuple(STAR_SCHEMAS)
FACT_CLUSTER_COLUMNS = ("event_date", "venue_id", "channel_id")
# Table that names the build published last and the folders of its six tables.
RELEASE_TABLE = "star_release"


def run_concurrently(tasks, max_workers: int = 4) -> None:
    """Run independent Spark actions from a few driver threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


class NoWeatherError(RuntimeError):
    """No listed weather station delivered a row in the fetch window."""


class PublishError(RuntimeError):
    """At least one star table failed to load, so none was replaced.

    ``statuses`` holds every table's outcome and ``reasons`` the error of each that failed.
    """

    def __init__(self, statuses: list[tuple[str, int | None, str]], reasons: dict[str, Exception]):
        told = "; ".join(f"{table}: {str(error)[:500]}" for table, error in reasons.items())
        super().__init__(f"tables failed to load: {told}")
        self.statuses, self.reasons = statuses, reasons


def stage_weather(
    spark: SparkSession,
    feeds: FeedPaths,
    path: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Stage the listed stations' observations at ``path``; return the station coverage report.

    The report is kept beside the staged rows, in ``<path>_coverage``. Raises
    :class:`NoWeatherError`, staging no rows, when every listed station is empty.
    """
    obs = read_weather_obs(spark, feeds.weather_obs, feeds.form)
    stations = read_stations(spark, feeds.stations, feeds.form)
    station_coverage(obs, stations, start, end).write.mode("overwrite").parquet(f"{path}_coverage")
    coverage = spark.read.parquet(f"{path}_coverage")
    if coverage.where(F.col("obs_rows") > 0).isEmpty():
        raise NoWeatherError("no listed weather station has observations in the fetch window")
    csv_sink(weather_fetch(obs, stations, start, end), path)
    return coverage


def read_staged_weather(spark: SparkSession, path: str) -> DataFrame:
    return typed_load(spark, path, STAGED_WEATHER_SCHEMA).select(*STAGED_WEATHER_COLUMNS)


@dataclass(frozen=True)
class StarBuild:
    """Where a build staged its six tables and its audit reports."""

    folder: str

    def table_path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def audit_path(self, name: str) -> str:
        return f"{self.folder}/_audit/{name}"

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        return typed_load(spark, self.table_path(name), STAR_SCHEMAS[name])

    def star(self, spark: SparkSession) -> star.Star:
        return star.Star(**{name: self.load(spark, name) for name in LOAD_ORDER})


def star_build(
    spark: SparkSession,
    feeds: FeedPaths,
    staged_weather: str,
    folder: str,
    salt_buckets: int = star.DEFAULT_SALT_BUCKETS,
) -> StarBuild:
    """Clean and audit the feeds and stage the six star tables as CSV folders under ``folder``.

    Audits (rows read, dropped and kept per feed; missing weather values; capacity keys listed
    more than once; dropped ticket lines) are written beside the tables as Parquet. Conflicting
    capacity keys are reported, and their ticket lines are multiplied as the model states.
    """
    build = StarBuild(folder)
    raw_tickets = read_tickets(spark, feeds.tickets, feeds.form)
    raw_sections = read_sections(spark, feeds.sections, feeds.form)
    staged = read_staged_weather(spark, staged_weather)

    # Type every ticket line once; everything below reads the typed lines from files.
    clean.typed_ticket_lines(raw_tickets).write.mode("overwrite").parquet(
        build.audit_path("typed_tickets")
    )
    typed = spark.read.parquet(build.audit_path("typed_tickets"))
    tickets = typed.where(F.col("kept")).select(*clean.CLEAN_TICKET_COLUMNS)
    sections = clean.clean_sections(raw_sections)
    weather = clean.clean_weather(staged)

    audit_reports = {
        "feed_row_audit": audits.row_audit(typed, "tickets", F.col("kept"))
        .unionByName(audits.feed_row_audit_sections(raw_sections))
        .unionByName(audits.feed_row_audit_weather(staged)),
        "weather_null_profile": audits.weather_null_profile(staged),
        "section_key_conflicts": audits.section_key_conflicts(sections),
        "ticket_quarantine": typed.where(~F.col("kept")).select(*clean.QUARANTINE_COLUMNS),
    }

    def write_audit(name: str, df: DataFrame):
        return lambda: df.write.mode("overwrite").parquet(build.audit_path(name))

    def stage_dim(name: str, make):
        return lambda: csv_sink(make(), build.table_path(name))

    def stage_members():
        # The customer dimension is staged together with each account's line count, which
        # decides which accounts are salted in the fact join; the table has two columns only.
        star.customer_members(tickets).write.mode("overwrite").parquet(
            build.audit_path("customer_lines")
        )
        members = spark.read.parquet(build.audit_path("customer_lines"))
        csv_sink(members.select("acct_id", "customer_id"), build.table_path("dim_customer"))

    # The audits and the dimensions are independent of each other: their jobs are submitted
    # together so that small jobs do not leave the cluster idle while each waits its turn.
    run_concurrently(
        [write_audit(name, df) for name, df in audit_reports.items()]
        + [
            stage_dim("dim_venue", lambda: star.dim_venue(sections)),
            stage_dim("dim_weather", lambda: star.dim_weather(weather)),
            stage_dim("dim_date", lambda: star.dim_date(tickets)),
            stage_dim("dim_channel", lambda: star.dim_channel(tickets)),
            stage_members,
        ]
    )

    staged_members = spark.read.parquet(build.audit_path("customer_lines"))
    fact = star.fact_ticket_sales(
        tickets,
        sections,
        build.load(spark, "dim_venue"),
        build.load(spark, "dim_weather"),
        build.load(spark, "dim_channel"),
        build.load(spark, "dim_customer"),
        customer_lines=staged_members.select("acct_id", "lines"),
        salt_buckets=salt_buckets,
    )
    csv_sink(fact, build.table_path("fact_ticket_sales"))
    return build


def star_publish(
    spark: SparkSession,
    build: StarBuild,
    database: str,
    location: str,
    partitions: int | None = None,
) -> list[tuple[str, int | None, str]]:
    """Replace the six tables of ``database`` with the staged build; confirm each by reading back.

    Every table is tried, in load order, and gets ``(table_name, row_count, status)``. If any
    failed, :class:`PublishError` is raised and all six tables stay as they were.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    statuses: list[tuple[str, int | None, str]] = []
    versions: dict[str, str] = {}
    reasons: dict[str, Exception] = {}
    release = uuid.uuid4().hex
    loaded: list[DataFrame] = []
    for name in LOAD_ORDER:
        try:
            df = build.load(spark, name)
            if name == "fact_ticket_sales":
                # Clustering looks at all rows before it moves them; they are parsed only once.
                df.persist(StorageLevel.DISK_ONLY)
                loaded.append(df)
                df = clustered(df, FACT_CLUSTER_COLUMNS, partitions)
            versions[name] = write_version(df, f"{location}/{name}", f"build={release}")
            statuses.append((name, spark.read.parquet(versions[name]).count(), "loaded"))
        except Exception as error:
            reasons[name] = error
            statuses.append((name, None, "failed"))
        finally:
            while loaded:
                loaded.pop().unpersist()
    if reasons:
        raise PublishError(statuses, reasons) from next(iter(reasons.values()))
    for name, version in versions.items():
        _add_version(spark, database, location, name, release, version)
    record = spark.createDataFrame([(release, *v) for v in versions.items()], "build string, table_name string, folder string")
    # The switch: from here on, all six views show the new build.
    swap_in_table(record.coalesce(1), f"{database}.{RELEASE_TABLE}", f"{location}/{RELEASE_TABLE}")
    for name in LOAD_ORDER:
        _show_release(spark, database, name)
    return statuses


def _versions_table(database: str, name: str) -> str:
    return f"{database}.{name}_builds"


def _add_version(spark: SparkSession, database: str, location: str, name: str, release: str, version: str) -> None:
    """Make a written version a partition of the table that holds all builds of ``name``."""
    table = _versions_table(database, name)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAR_SCHEMAS[name])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, build string) USING parquet PARTITIONED BY (build) LOCATION '{location}/{name}'")
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (build = '{release}') LOCATION '{version}'")


def _show_release(spark: SparkSession, database: str, name: str) -> None:
    """Create the view ``name`` if it isn't there; it follows the release record by itself."""
    found = spark.sql(f"SHOW VIEWS IN {database} LIKE '{name}'").where(~F.col("isTemporary"))
    if found.isEmpty():
        # An earlier layout had tables under these names.
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        columns = ", ".join(STAR_SCHEMAS[name].names)
        current = f"SELECT max(build) FROM {database}.{RELEASE_TABLE}"
        spark.sql(f"CREATE VIEW {database}.{name} AS SELECT {columns} FROM {_versions_table(database, name)} WHERE build = ({current})")


PUBLISH_STATUS_SCHEMA = "table_name string, row_count bigint, status string"


def published_star(spark: SparkSession, database: str) -> star.Star:
    """The six tables published last, all from one build even while a new one is being published."""
    folders = spark.table(f"{database}.{RELEASE_TABLE}").collect()
    return star.Star(**{row.table_name: spark.read.parquet(row.folder) for row in folders})


def star_refresh(
    spark: SparkSession,
    feeds: FeedPaths,
    folder: str,
    database: str,
    location: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Nightly full refresh: stage weather, build the star once, publish all six tables.

    Returns one ``(table_name, row_count, status)`` row per table, in load order.
    """
    stage_weather(spark, feeds, f"{folder}/staged_weather", start, end)
    build = star_build(spark, feeds, f"{folder}/staged_weather", f"{folder}/star")
    statuses = star_publish(spark, build, database, location)
    return spark.createDataFrame(statuses, PUBLISH_STATUS_SCHEMA)


def report_suite(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Run the seven standard reports over a published star and keep each one's result.

    Each report's rows go to ``report_<name>`` and its preview (first rows in report order) to
    ``preview_<name>``. Returns ``(report, row_count)`` per report.
    """
    published = published_star(spark, database)
    counts = []
    for name, report in reports.STANDARD_REPORTS.items():
        result = report(published)
        swap_in_table(result, f"{database}.report_{name}", f"{location}/report_{name}")
        kept = spark.table(f"{database}.report_{name}")
        preview = kept.orderBy(*reports.report_order(name)).limit(reports.PREVIEW_ROWS[name])
        swap_in_table(preview, f"{database}.preview_{name}", f"{location}/preview_{name}")
        counts.append((name, kept.count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def fact_year_partition_write(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by calendar year of the game; read back rows per partition."""
    partitioned_write(
        fact.withColumn("year", F.year("event_date").cast("int")),
        path,
        ["year"],
        spread_by=["event_date", "venue_id", "customer_id"],
    )
    back = spark.read.parquet(path)
    return back.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
