"""The star schema: five dimensions and the ticket fact.

Ids are dense, start at 1 and follow first appearance in the source (line order), so they do not
depend on partitioning. The fact keeps every cleaned ticket line: lookups are left joins, and a
line whose game section is listed k times in the capacity sheet gives k fact rows.

Join plan of the fact, largest side first:

* section, venue and weather keys depend only on the capacity sheet and the weather, so they are
  resolved on those small tables first and reach the ticket lines as one broadcast lookup;
* ``date_id`` is the date's ``yyyymmdd`` key, computed in place, because the date dimension is
  made from the same kept lines and therefore holds every fact date;
* channels are few and are broadcast after a check of their number;
* the customer dimension grows with the data and is joined by a shuffle, with the few accounts
  that hold a large share of all lines salted over several tasks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import date_key, iso_weekday, month_name, weekday_name
from turnstile.functions.measures import membership_flag
from turnstile.operators.joins import bounded_broadcast, hot_keys, salted_join
from turnstile.operators.keys import dense_ids, first_appearance, keep_first, line_bucket
from turnstile.plans.clean import (
    CLEAN_MEASURES,
    CLEAN_TICKET_COLUMNS,
    clean_sections,
    clean_tickets,
    clean_weather,
    typed_ticket_lines,
)
from turnstile.plans.weather import DEFAULT_END, DEFAULT_START, weather_fetch
from turnstile.session import materialize
from turnstile.sources.feeds import (
    FeedPaths,
    read_sections,
    read_stations,
    read_tickets,
    read_weather_obs,
)

FACT_COLUMNS = (
    "event_date",
    "date_id",
    "venue_id",
    "customer_id",
    "channel_id",
    "weather_id",
    "num_tickets",
    "ticket_price",
    "total_spend",
)
DIM_WEATHER_COLUMNS = ("event_date", *CLEAN_MEASURES, "city", "weather_id")

# Salt buckets for accounts that hold a large share of all ticket lines.
DEFAULT_SALT_BUCKETS = 32
# An account is hot when it holds at least 1/HOT_SHARE of all kept lines, or as many lines as one
# shuffle partition should hold, if that is less.
HOT_SHARE = 64


@dataclass(frozen=True)
class Star:
    """The six star tables, in load order."""

    dim_venue: DataFrame
    dim_weather: DataFrame
    dim_date: DataFrame
    dim_channel: DataFrame
    dim_customer: DataFrame
    fact_ticket_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def sales(self) -> DataFrame:
        """Every fact row."""
        return self.fact_ticket_sales

    def with_venue(self) -> DataFrame:
        """Fact rows that have a venue, with its date, section, city and capacity."""
        venues = self.dim_venue.select(
            "venue_id",
            F.col("event_date").alias("venue_date"),
            "section",
            "home_city",
            "section_capacity",
        )
        return self.fact_ticket_sales.join(venues, "venue_id", "inner")

    def with_date(self) -> DataFrame:
        """Fact rows with the calendar attributes of their game."""
        return self.fact_ticket_sales.join(self.dim_date.drop("event_date"), "date_id", "inner")

    def with_weather(self) -> DataFrame:
        """Fact rows whose game has weather, with its measures."""
        return self.fact_ticket_sales.join(self.dim_weather.drop("event_date"), "weather_id", "inner")

    def name_channels(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``purchase_channel`` that their ``channel_id`` stands for."""
        return rows.join(self.dim_channel, "channel_id", "inner")

    def name_accounts(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``acct_id`` that their ``customer_id`` stands for."""
        return rows.join(self.dim_customer, "customer_id", "inner")


def calendar() -> list[Column]:
    """Calendar attributes of ``event_date``."""
    d = F.col("event_date")
    weekday = iso_weekday(d)
    return [
        date_key(d).alias("date_id"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        F.year(d).cast("int").alias("year"),
        weekday.alias("weekday"),
        weekday_name(d).alias("weekday_name"),
        membership_flag(weekday, (6, 7)).alias("is_weekend"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
    ]


def dim_date(tickets: DataFrame) -> DataFrame:
    """Calendar attributes of every date with a kept ticket line, sorted by date."""
    dates = tickets.select("event_date").distinct()
    return dates.select("event_date", *calendar()).orderBy("event_date")


def dim_venue(sections: DataFrame) -> DataFrame:
    """Distinct (date, section, city, capacity) tuples of the capacity sheet, by first line."""
    tuples = first_appearance(
        sections, ["event_date", "section", "home_city", "section_capacity"], ["line_no"]
    )
    return dense_ids(tuples, ["line_no"], "venue_id", line_bucket("line_no")).select(
        "event_date", "section", "home_city", "section_capacity", "venue_id"
    )


def numbered_weather(weather: DataFrame) -> DataFrame:
    """The rows of :func:`dim_weather` with the ``line_no`` that each came from."""
    first = keep_first(weather, ["event_date", "city"], "line_no")
    return dense_ids(first, ["line_no"], "weather_id", line_bucket("line_no")).select(
        *DIM_WEATHER_COLUMNS, "line_no"
    )


def dim_weather(weather: DataFrame) -> DataFrame:
    """The first observation (smallest line) of each city and day, numbered by line."""
    return numbered_weather(weather).drop("line_no")


# Room for the lines of one export file in a position among all files.
LINES_PER_FILE = 1 << 40


def with_position(tickets: DataFrame) -> DataFrame:
    """Ticket lines with their ``position``: a number that orders them by ``src_file`` and ``line_no``.

    Spark aggregates numbers by hashing, but has to sort all lines to find a first file name.
    """
    by_name = Window.orderBy("src_file")
    files = tickets.select("src_file").distinct().select("src_file", F.row_number().over(by_name).alias("_file"))
    file = F.coalesce(F.col("_file").cast("bigint"), F.lit(0))
    position = file * F.lit(LINES_PER_FILE) + F.coalesce(F.col("line_no"), F.lit(0))
    return tickets.join(F.broadcast(files), "src_file", "left").withColumn("position", position).drop("_file")


def dim_channel(tickets: DataFrame) -> DataFrame:
    """Distinct normalized channels, numbered by first appearance (``src_file``, ``line_no``)."""
    # The first line in each file is found by hashing; few rows are left to be ordered by file name.
    in_files = tickets.groupBy("purchase_channel", "src_file").agg(F.min("line_no").alias("line_no"))
    # Numbering reads the distinct members twice (bucket sizes, then ids); they are materialized
    # once so that the aggregation over every ticket line is not repeated.
    members = materialize(first_appearance(in_files, ["purchase_channel"], ["src_file", "line_no"]))
    bucket = line_bucket("line_no", 1 << 20, "src_file")
    return dense_ids(members, ["src_file", "line_no"], "channel_id", bucket).select("purchase_channel", "channel_id")


def customer_members(tickets: DataFrame) -> DataFrame:
    """Distinct accounts with their id and number of kept lines."""
    lines = with_position(tickets.select("acct_id", "src_file", "line_no"))
    members = materialize(lines.groupBy("acct_id").agg(F.min("position").alias("position"), F.count(F.lit(1)).alias("lines")))
    return dense_ids(members, ["position"], "customer_id", line_bucket("position")).select(
        "acct_id", "customer_id", "lines"
    )


def dim_customer(tickets: DataFrame) -> DataFrame:
    """Distinct accounts (case kept, ``nan`` for none), numbered by first appearance."""
    return customer_members(tickets).select("acct_id", "customer_id")


def section_keys(sections: DataFrame, venues: DataFrame, weather: DataFrame) -> DataFrame:
    """Every capacity line's (date, section) with its city, venue id and weather id.

    A section listed k times yields k rows, and a tuple with m capacities matches m venues, which
    is how the fact multiplies lines that match repeated capacity rows.
    """
    w = weather.select(
        "event_date", F.col("city").alias("home_city"), "weather_id"
    )
    return (
        sections.select("event_date", "section", "home_city")
        .join(venues.select("event_date", "section", "home_city", "venue_id"),
              ["event_date", "section", "home_city"], "left")
        .join(w, ["event_date", "home_city"], "left")
    )


def fact_ticket_sales(
    tickets: DataFrame,
    sections: DataFrame,
    venues: DataFrame,
    weather: DataFrame,
    channels: DataFrame,
    customers: DataFrame,
    *,
    customer_lines: DataFrame | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Each cleaned ticket line keyed to date, venue, customer, channel and weather.

    ``customer_lines`` (``acct_id, lines``) enables salting of hot accounts; without it the
    customer join is a plain shuffle join.
    """
    keys = bounded_broadcast(section_keys(sections, venues, weather))
    rows = tickets.join(keys, ["event_date", "section"], "left")
    rows = rows.join(bounded_broadcast(channels), "purchase_channel", "left")
    if customer_lines is not None:
        partitions = int(tickets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot = hot_keys(customer_lines, "acct_id", "lines", max(HOT_SHARE, partitions))
        rows = salted_join(
            rows, customers, "acct_id", hot, ["src_file", "line_no"], salt_buckets, "left"
        )
    else:
        rows = rows.join(customers, "acct_id", "left")
    return rows.select(
        "event_date",
        date_key("event_date").alias("date_id"),
        "venue_id",
        "customer_id",
        "channel_id",
        "weather_id",
        "num_tickets",
        "ticket_price",
        "total_spend",
    )


@dataclass(frozen=True)
class CleanFeeds:
    """The three cleaned feeds."""

    tickets: DataFrame
    sections: DataFrame
    weather: DataFrame


def stage_typed_tickets(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Type every raw ticket line once into a Parquet table at ``path``; return the kept lines.

    The dimensions and the fact each read the ticket lines, so reading typed columns from files
    replaces several typing passes over the raw text with one, and cuts the lineage there.
    """
    typed_ticket_lines(raw).write.mode("overwrite").parquet(path)
    typed = spark.read.parquet(path)
    return typed.where(F.col("kept")).select(*CLEAN_TICKET_COLUMNS)


def clean_feeds(
    spark: SparkSession,
    feeds: FeedPaths,
    start=DEFAULT_START,
    end=DEFAULT_END,
    staging: str | None = None,
) -> CleanFeeds:
    """Read and clean the raw feeds.

    Lazily, unless ``staging`` names a folder: the typed ticket lines are then written there once
    (see :func:`stage_typed_tickets`) and read back.
    """
    staged = weather_fetch(
        read_weather_obs(spark, feeds.weather_obs, feeds.form), read_stations(spark, feeds.stations, feeds.form), start, end
    )
    raw = read_tickets(spark, feeds.tickets, feeds.form, grouped=staging is None)
    if staging is None:
        tickets = clean_tickets(raw)
    else:
        tickets = stage_typed_tickets(spark, raw, f"{staging}/typed_tickets")
    return CleanFeeds(
        tickets=tickets,
        sections=clean_sections(read_sections(spark, feeds.sections, feeds.form)),
        weather=clean_weather(staged),
    )


def star_from_clean(
    clean: CleanFeeds, salt_buckets: int = DEFAULT_SALT_BUCKETS, staged: bool = False
) -> Star:
    """All six tables from the cleaned feeds, as lazy DataFrames.

    With ``staged``, the venue and weather dimensions are computed and kept first, so that the
    fact's plan reads them instead of numbering them again.
    """
    keep = materialize if staged else (lambda df: df)
    # Channels and accounts always materialize their distinct members; all four are independent.
    with ThreadPoolExecutor(max_workers=4) as pool:
        jobs = [
            pool.submit(lambda: keep(dim_venue(clean.sections))),
            pool.submit(lambda: keep(dim_weather(clean.weather))),
            pool.submit(dim_channel, clean.tickets),
            pool.submit(customer_members, clean.tickets),
        ]
        venues, weather, channels, members = [job.result() for job in jobs]
    customers = members.select("acct_id", "customer_id")
    fact = fact_ticket_sales(
        clean.tickets,
        clean.sections,
        venues,
        weather,
        channels,
        customers,
        customer_lines=members.select("acct_id", "lines"),
        salt_buckets=salt_buckets,
    )
    return Star(
        dim_venue=venues,
        dim_weather=weather,
        dim_date=dim_date(clean.tickets),
        dim_channel=channels,
        dim_customer=customers,
        fact_ticket_sales=fact,
    )


def build_star(
    spark: SparkSession,
    feeds: FeedPaths,
    start=DEFAULT_START,
    end=DEFAULT_END,
    staging: str | None = None,
) -> Star:
    """The star schema from the raw feeds; lazy unless ``staging`` is given (see ``clean_feeds``)."""
    return star_from_clean(clean_feeds(spark, feeds, start, end, staging), staged=staging is not None)
