"""Sales lines for a single report, straight from the cleaned feeds.

A report over the raw feeds needs no surrogate ids, so it needs no dimension of channels or accounts
and no copy of the feed. One scan reads the columns that the report uses, one lookup built from the
capacity sheet gives each line its venue (and weather), and the aggregation follows. The rows are
those of the fact table: a section listed k times gives k rows for each of its lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.joins import bounded_broadcast
from turnstile.operators.keys import keep_first
from turnstile.plans.star import CleanFeeds, calendar

GAME_SECTION = ["event_date", "section"]


@dataclass(frozen=True)
class DirectSales:
    """Kept ticket lines with lookups by natural keys; offers reports what a ``Star`` offers.

    ``customer_id`` and ``channel_id`` hold the account and the channel themselves.
    """

    tickets: DataFrame
    sections: DataFrame
    dim_venue: DataFrame
    dim_weather: DataFrame

    def _places(self) -> DataFrame:
        # Each capacity line meets every capacity listed for its section, as in the fact.
        listed = self.sections.select(*GAME_SECTION, "home_city")
        return listed.join(self.dim_venue, [*GAME_SECTION, "home_city"])

    def sales(self) -> DataFrame:
        """Every line, once for each place that it matches, or once if there is none."""
        places = self._places().select(*GAME_SECTION)
        return self.tickets.join(bounded_broadcast(places), GAME_SECTION, "left")

    def with_venue(self) -> DataFrame:
        """Lines that have a venue, with its date, section, city and capacity."""
        rows = self.tickets.join(bounded_broadcast(self._places()), GAME_SECTION)
        return rows.withColumn("venue_date", F.col("event_date"))

    def with_date(self) -> DataFrame:
        """Lines with the calendar attributes of their game."""
        return self.sales().select("*", *calendar())

    def with_weather(self) -> DataFrame:
        """Lines whose game has weather, with its measures."""
        weather = self.dim_weather.withColumnRenamed("city", "home_city")
        places = self._places().join(weather, ["event_date", "home_city"])
        return self.tickets.join(bounded_broadcast(places), GAME_SECTION)

    def name_channels(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("purchase_channel", F.col("channel_id"))

    def name_accounts(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("acct_id", F.col("customer_id"))


def direct_sales(clean: CleanFeeds) -> DirectSales:
    """Sales lines over lazily cleaned feeds."""
    return DirectSales(
        tickets=clean.tickets.select(
            *GAME_SECTION,
            F.col("acct_id").alias("customer_id"),
            F.col("purchase_channel").alias("channel_id"),
            "num_tickets",
            "total_spend",
        ),
        sections=clean.sections,
        dim_venue=clean.sections.select(*GAME_SECTION, "home_city", "section_capacity").distinct(),
        dim_weather=keep_first(clean.weather, ["event_date", "city"], "line_no").drop("line_no"),
    )
