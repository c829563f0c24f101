"""Late weather: stored ticket facts get their game's weather once it has been observed.

Tickets are sold long before anyone knows the weather of the game. The fact is stored by game date, and
a weather row keeps its id for good. So a revised observation changes only the small weather table,
and a new one only the dates that it is the weather of. What has to change is written to new folders,
and one small file then says which folders count. A stop before that leaves the old state, and a
rerun begins anew; once the file is there, a rerun finds nothing to do.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.joins import bounded_broadcast, hot_keys, salted_join
from turnstile.operators.keys import dense_ids, keep_first, line_bucket
from turnstile.plans.star import DEFAULT_SALT_BUCKETS, Star
from turnstile.session import materialize
from turnstile.sources.sinks import partitioned_write, write_version

_CITY_DAY = ["event_date", "city"]


class StoredSales:
    """The ticket fact and its weather dimension in a folder, kept up to date in place.

    The record of current folders has one row for each game date, which is all that the driver holds.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self) -> tuple[int, str | None, dict]:
        """Number of the last release, its weather folder and the fact's folder of each date."""
        try:
            records = self.spark.read.parquet(f"{self.root}/releases")
        except AnalysisException:
            return 0, None, {}
        last = records.select(F.max("release")).scalar()
        rows = records.where(F.col("release") == last).collect()
        weather = next(r.version for r in rows if r.event_date is None)
        return rows[0].release, weather, {r.event_date: r.version for r in rows if r.event_date is not None}

    def _release(self, number: int, weather: str, dates: dict) -> None:
        rows = [(number, None, weather), *((number, date, version) for date, version in dates.items())]
        # A single file, so that the release appears as a whole or not at all.
        self.spark.createDataFrame(rows, "release int, event_date date, version string").coalesce(1).write.mode("append").parquet(f"{self.root}/releases")

    def _write_fact(self, fact: DataFrame) -> dict:
        """Write ``fact`` to a new folder; returns the dates in it with the folder's name."""
        version = f"v{uuid.uuid4().hex}"
        path = f"{self.root}/fact/version={version}"
        partitioned_write(fact, path, ["event_date"], ["venue_id", "customer_id"])
        if fact.isEmpty():
            return {}
        return {r.event_date: version for r in self.spark.read.parquet(path).select("event_date").distinct().collect()}

    def store(self, fact: DataFrame, weather: DataFrame) -> None:
        """Store a fact with the weather known so far (see :func:`turnstile.plans.star.numbered_weather`)."""
        number, _, _ = self._current()
        fact.limit(0).write.mode("append").parquet(f"{self.root}/layout")
        self._release(number + 1, write_version(weather, f"{self.root}/weather"), self._write_fact(fact))

    def weather(self) -> DataFrame:
        """The stored weather dimension, with the ``line_no`` of each observation."""
        return self.spark.read.parquet(self._current()[1])

    def fact(self, dates: list | None = None) -> DataFrame:
        """The stored fact, or its rows for ``dates``."""
        schema = self.spark.read.parquet(f"{self.root}/layout").schema
        folders = self._current()[2]
        paths = [f"{self.root}/fact/version={v}/event_date={d}" for d, v in folders.items() if dates is None or d in dates]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/fact").parquet(*paths).select(*schema.names)

    def add_weather(self, arrived: DataFrame, venues: DataFrame) -> list:
        """Take in cleaned observations; returns the game dates whose facts were rewritten.

        Of all observations of a city and day, the one with the smallest ``line_no`` counts, whenever it
        arrives. Observations without a city belong to no game and are left out.
        """
        number, version, folders = self._current()
        stored = self.spark.read.parquet(version)
        both = stored.drop("weather_id").unionByName(arrived.where("city is not null").select(*stored.drop("weather_id").columns))
        first = materialize(keep_first(both, _CITY_DAY, "line_no"))
        if first.join(stored, [*_CITY_DAY, "line_no"], "left_anti").isEmpty():
            return []
        known = first.join(stored.select(*_CITY_DAY, "weather_id"), _CITY_DAY)
        unseen = first.join(stored, _CITY_DAY, "left_anti")
        largest = stored.select(F.coalesce(F.max("weather_id"), F.lit(0))).scalar()
        fresh = materialize(dense_ids(unseen, ["line_no"], "weather_id", line_bucket("line_no"), offset=largest))
        merged = write_version(known.unionByName(fresh), f"{self.root}/weather")

        games = venues.select("event_date", F.col("home_city").alias("city")).distinct()
        touched = [r.event_date for r in fresh.join(games, _CITY_DAY).select("event_date").distinct().collect() if r.event_date in folders]
        if touched:
            # The weather of a fact row is that of its venue's city.
            late = venues.join(fresh.select("event_date", F.col("city").alias("home_city"), F.col("weather_id").alias("late_id")), ["event_date", "home_city"])
            rows = self.fact(touched).join(bounded_broadcast(late.select("venue_id", "late_id")), "venue_id", "left")
            rows = rows.withColumn("weather_id", F.coalesce("weather_id", "late_id")).select(*self.fact([]).columns)
            folders = folders | self._write_fact(rows)
        self._release(number + 1, merged, folders)
        return sorted(touched)


def sales_with_weather(star: Star) -> DataFrame:
    """Each fact row with its buyer, host city and weather as values; null where it has none."""
    fact = star.fact_ticket_sales
    lines = fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    hot = hot_keys(lines, "customer_id", "lines")
    rows = salted_join(fact, star.dim_customer, "customer_id", hot, ["event_date", "venue_id", "total_spend"], DEFAULT_SALT_BUCKETS)
    rows = rows.join(bounded_broadcast(star.dim_venue.select("venue_id", "home_city")), "venue_id", "left")
    weather = star.dim_weather.select("weather_id", "avg_temp_c", "precip_mm", "snow_mm")
    return rows.join(bounded_broadcast(weather), "weather_id", "left").select(
        "event_date", "home_city", "acct_id", "num_tickets", "total_spend", "avg_temp_c", "precip_mm", "snow_mm"
    )
