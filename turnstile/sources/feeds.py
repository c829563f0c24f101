"""Raw feeds, read by column name with every business field as text.

The feeds arrive as Parquet tables (one per feed) or as headered CSV exports. Either way the
business fields are kept as the text that was typed into the source files: typing and
validation are the cleaning jobs' work, done once, with fixed schemas from there on.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Business fields of a ticket export line, as text.
TICKET_TEXT_COLUMNS = (
    "event_date",
    "section",
    "row",
    "seat",
    "ticket_price",
    "purchase_channel",
    "acct_id",
    "num_tickets",
    "total_spend",
)
# Columns that locate a ticket line in its delivery.
TICKET_SOURCE_COLUMNS = ("src_file", "line_no", "exported_at")

SECTION_TEXT_COLUMNS = ("event_date", "section", "section_capacity", "home_city")

# Raw daily weather measures, in feed order.
WEATHER_MEASURES = (
    "tavg",
    "tmin",
    "tmax",
    "prcp",
    "snow",
    "wdir",
    "wspd",
    "wpgt",
    "pres",
    "tsun",
)
STATION_COLUMNS = ("city", "station_id")

# Tokens a spreadsheet export uses for an empty cell; CSV scans turn them into NULL.
DEFAULT_NULL_TOKENS = ("",)


PARQUET, CSV = "parquet", "csv"

# Ticket lines that one task groups or sorts at a time, so that its memory doesn't grow with the feed.
LINES_PER_TASK = 1 << 21
# The same for groups that may be as many as the lines: a task holds them in two tables at once.
GROUPS_PER_TASK = 1 << 19


@dataclass(frozen=True)
class FeedPaths:
    """Locations of the four raw feeds, all as Parquet tables or all as headered CSV."""

    tickets: str
    sections: str
    weather_obs: str
    stations: str
    form: str = PARQUET

    @classmethod
    def in_folder(cls, folder: str) -> "FeedPaths":
        """The conventional layout: one Parquet table per feed inside ``folder``."""
        folder = folder.rstrip("/")
        return cls(
            tickets=f"{folder}/ticket_sales.parquet",
            sections=f"{folder}/event_sections.parquet",
            weather_obs=f"{folder}/weather_obs.parquet",
            stations=f"{folder}/weather_stations.parquet",
        )

    @classmethod
    def csv_in_folder(cls, folder: str) -> "FeedPaths":
        """One headered CSV file or folder of such files per feed inside ``folder``."""
        folder = folder.rstrip("/")
        return cls(
            tickets=f"{folder}/ticket_sales.csv",
            sections=f"{folder}/event_sections.csv",
            weather_obs=f"{folder}/weather_obs.csv",
            stations=f"{folder}/weather_stations.csv",
            form=CSV,
        )


def _scan(spark: SparkSession, path: str, form: str, columns: Sequence[str]) -> DataFrame:
    """The feed at ``path``; from CSV, only ``columns``, found by header name."""
    if form == CSV:
        return csv_scan(spark, path, columns)
    if form == PARQUET:
        return spark.read.parquet(path)
    raise ValueError(f"unknown feed form {form!r}; known are {PARQUET!r} and {CSV!r}")


def spread(df: DataFrame, keys: Iterable[str], tasks: int = 1) -> DataFrame:
    """Rebalance a scan that yields fewer partitions than ``tasks`` or than the session has cores.

    Typing the feeds is CPU-bound, and one large Parquet row group is read by a single task. Rows
    are hash-partitioned on their line identity (``keys``), which spreads them evenly and, unlike
    a round-robin exchange, needs no sort to be deterministic when a task is retried. A table of
    many files already yields more partitions than cores and is left as it is.
    """
    tasks = max(tasks, df.sparkSession.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks, *keys)
    return df


def _as_text(df: DataFrame, text_cols: Iterable[str], keep: Iterable[str]) -> DataFrame:
    cols = [F.col(c) for c in keep] + [F.col(c).cast("string").alias(c) for c in text_cols]
    return df.select(*cols)


def read_tickets(spark: SparkSession, path: str, form: str = PARQUET, grouped: bool = False) -> DataFrame:
    """Ticket export lines: ``src_file, line_no, exported_at`` plus the nine fields as text.

    Lines that will be ``grouped`` come in partitions of about ``LINES_PER_TASK``. The scan cuts files by
    their compressed size, which says little about how many groups a task will hold in memory.
    """
    raw = _scan(spark, path, form, (*TICKET_SOURCE_COLUMNS, *TICKET_TEXT_COLUMNS))
    if form == CSV:
        raw = raw.withColumns({"line_no": F.col("line_no").cast("bigint"), "exported_at": F.col("exported_at").cast("timestamp")})
    # Parquet files tell their number of lines without being read; each CSV file is a partition of its own.
    tasks = -(-raw.count() // LINES_PER_TASK) if grouped and form == PARQUET else 1
    return _as_text(spread(raw, ("src_file", "line_no"), tasks), TICKET_TEXT_COLUMNS, TICKET_SOURCE_COLUMNS)


def grouping_tasks(spark: SparkSession, path: str) -> int:
    """Tasks for groups of the ticket lines at ``path`` (Parquet), ``GROUPS_PER_TASK`` at most for each task."""
    return max(spark.sparkContext.defaultParallelism, -(-spark.read.parquet(path).count() // GROUPS_PER_TASK))


def read_sections(spark: SparkSession, path: str, form: str = PARQUET) -> DataFrame:
    """Capacity sheet lines: ``line_no`` plus the four fields as text."""
    raw = _scan(spark, path, form, ("line_no", *SECTION_TEXT_COLUMNS))
    return _as_text(raw.withColumn("line_no", F.col("line_no").cast("bigint")), SECTION_TEXT_COLUMNS, ("line_no",))


def read_weather_obs(spark: SparkSession, path: str, form: str = PARQUET) -> DataFrame:
    """Bulk weather observations: ``line_no, station_id, time``, measures as text, ``fetched_at``."""
    raw = _scan(spark, path, form, ("line_no", "station_id", "time", *WEATHER_MEASURES, "fetched_at"))
    if form == CSV:
        raw = raw.withColumns({"line_no": F.col("line_no").cast("bigint"), "fetched_at": F.col("fetched_at").cast("timestamp")})
    raw = spread(raw, ("line_no",))
    return raw.select(
        "line_no",
        F.col("station_id").cast("string").alias("station_id"),
        F.col("time").cast("string").alias("time"),
        *[F.col(c).cast("string").alias(c) for c in WEATHER_MEASURES],
        "fetched_at",
    )


def read_stations(spark: SparkSession, path: str, form: str = PARQUET) -> DataFrame:
    """City-to-station lookup."""
    return _as_text(_scan(spark, path, form, STATION_COLUMNS), STATION_COLUMNS, ())


class MissingColumnError(ValueError):
    """A CSV feed's header lacks a column that the jobs need."""


def csv_scan(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read a headered CSV export as text and select ``columns`` by header name.

    No schema is inferred, so every value stays the text that was typed: blanks, commas, doubled quotes
    and line breaks included. A missing file or column stops the job. Empty cells, quoted or not, and
    cells equal to one of ``null_tokens`` become NULL. As quoted fields may hold line breaks, each file
    is read by one task; large feeds should arrive as many files.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise MissingColumnError(f"{path} lacks the columns {', '.join(missing)}; it has {', '.join(raw.columns)}")
    tokens = sorted({"", *null_tokens})
    return raw.select(*[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in columns])
