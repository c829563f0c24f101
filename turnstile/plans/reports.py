"""Reports over the star schema.

Joins between the fact and a dimension are inner, so a fact row without a venue (or weather)
drops out of the reports that need one. Averages weigh every event equally: totals are first
reduced to one row per event, then averaged. Results are rounded to two places, halves away
from zero; a ratio whose divisor is 0 is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import season_label
from turnstile.functions.measures import percent, ratio, round_half_away, threshold_bucket
from turnstile.operators.aggregates import account_totals, event_totals, per_event_average, share_of_group
from turnstile.plans.clean import CLEAN_MEASURES
from turnstile.plans.direct import DirectSales
from turnstile.plans.star import Star

# Reports run over a star, or over the feeds without one.
Sales = Star | DirectSales

FREEZING_BELOW = "Below 0°C"
FREEZING_AT_OR_ABOVE = "Above or equal 0°C"

# Rows shown when each standard report is previewed, in report order.
PREVIEW_ROWS = {
    "sales_by_weekday": 10,
    "sales_by_temperature": 5,
    "section_utilization": 75,
    "sales_by_city": 10,
    "channel_mix_by_city": 50,
    "repeat_customers_by_city": 10,
    "attendance_per_game": 20,
}


def sales_by_weekday(star: Sales) -> DataFrame:
    """Typical per-game revenue, tickets and per-customer figures for each day of the week."""
    events = event_totals(star.with_date(), ["event_date", "weekday", "weekday_name"])
    return per_event_average(events, ["weekday", "weekday_name"]).orderBy("weekday")


def sales_by_weekend(star: Sales) -> DataFrame:
    """Typical per-game sales on weekend games (``is_weekend`` 1) against weekday games (0)."""
    events = event_totals(star.with_date(), ["event_date", "is_weekend"])
    return per_event_average(events, ["is_weekend"]).orderBy("is_weekend")


def sales_by_month(star: Sales) -> DataFrame:
    """Typical per-game sales for each calendar month of each season, with the game count."""
    events = event_totals(star.with_date(), ["event_date", "year", "month", "month_name"])
    averages = per_event_average(events, ["year", "month", "month_name"], with_events=True)
    return averages.orderBy("year", "month")


def sales_by_temperature(star: Sales, threshold: float = 0.0) -> DataFrame:
    """Typical per-game sales on freezing days against other days (NULL counts as not freezing)."""
    rows = star.with_weather().withColumn(
        "temp_category",
        threshold_bucket("avg_temp_c", threshold, FREEZING_BELOW, FREEZING_AT_OR_ABOVE),
    )
    events = event_totals(rows, ["event_date", "avg_temp_c", "temp_category"])
    return per_event_average(events, ["temp_category"]).orderBy("temp_category")


def sales_by_snow(star: Sales) -> DataFrame:
    """Typical per-game sales on days with snow on the ground against days without."""
    rows = star.with_weather().withColumn(
        "snow_category",
        F.when(F.col("snow_mm") > 0, F.lit("snow")).otherwise(F.lit("no snow")),
    )
    events = event_totals(rows, ["event_date", "snow_mm", "snow_category"])
    return per_event_average(events, ["snow_category"]).orderBy("snow_category")


def section_utilization(star: Sales) -> DataFrame:
    """Tickets sold against capacity for each section at each game (may exceed 100%)."""
    sold = star.with_venue().groupBy("event_date", "home_city", "section", "section_capacity").agg(
        F.sum("num_tickets").alias("total_tickets_sold")
    )
    return sold.select(
        "event_date",
        "home_city",
        "section",
        "section_capacity",
        "total_tickets_sold",
        round_half_away(percent("total_tickets_sold", "section_capacity")).alias("percent_full"),
    ).orderBy("home_city", "section", "event_date", F.col("percent_full").desc())


def section_utilization_preview(star: Sales, rows: int = 75) -> DataFrame:
    """The first rows of the section utilization report, with capacity as the final tie-breaker."""
    return (
        section_utilization(star)
        .orderBy(
            "home_city",
            "section",
            "event_date",
            F.col("percent_full").desc(),
            "section_capacity",
        )
        .limit(rows)
    )


def sales_by_city(star: Sales) -> DataFrame:
    """Host cities ranked by typical revenue per game, with realized ticket price."""
    events = event_totals(star.with_venue(), ["event_date", "home_city"])
    return per_event_average(events, ["home_city"], with_price=True).orderBy(
        F.col("avg_total_sales_per_event").desc()
    )


def channel_mix_by_city(star: Sales) -> DataFrame:
    """Each purchase channel's share of a host city's tickets."""
    rows = star.name_channels(star.with_venue())
    sold = rows.groupBy("home_city", "purchase_channel").agg(
        F.sum("num_tickets").alias("total_tickets_sold")
    )
    return sold.select(
        "home_city",
        "purchase_channel",
        "total_tickets_sold",
        share_of_group("total_tickets_sold", ["home_city"]).alias("percent_of_city_tickets"),
    ).orderBy("home_city", F.col("percent_of_city_tickets").desc())


def league_channel_mix(star: Sales) -> DataFrame:
    """Each purchase channel's share of all tickets sold across the league."""
    rows = star.name_channels(star.sales())
    sold = rows.groupBy("purchase_channel").agg(F.sum("num_tickets").alias("total_tickets_sold"))
    # The share's denominator is one row over a handful of channels.
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("total_tickets_sold").over(everything)
    return sold.select(
        "purchase_channel",
        "total_tickets_sold",
        round_half_away(ratio("total_tickets_sold", total) * 100).alias("percent_of_tickets"),
    ).orderBy(F.col("percent_of_tickets").desc())


def _account_dates(star: Sales) -> DataFrame:
    # customer_id and acct_id map one to one within a star, so distinct ids count accounts and
    # the large customer dimension need not be joined.
    return star.with_venue().groupBy("home_city", "customer_id").agg(
        F.count_distinct("event_date").alias("dates")
    )


def repeat_customers_by_city(star: Sales) -> DataFrame:
    """Share of each host city's accounts that bought for more than one game date there."""
    per_city = _account_dates(star).groupBy("home_city").agg(
        F.count_if(F.col("dates") > 1).cast("bigint").alias("repeat_customers"),
        F.count(F.lit(1)).alias("total_customers"),
    )
    return per_city.select(
        "home_city",
        "repeat_customers",
        "total_customers",
        round_half_away(percent("repeat_customers", "total_customers")).alias(
            "repeat_customer_pct"
        ),
    ).orderBy(F.col("repeat_customer_pct").desc())


def _per_game_attendance(star: Sales) -> DataFrame:
    per_section = star.with_venue().groupBy("venue_date", "home_city", "section").agg(
        F.max("section_capacity").alias("capacity"), F.sum("num_tickets").alias("sold")
    )
    return per_section.groupBy(F.col("venue_date").alias("event_date"), "home_city").agg(
        F.sum("capacity").alias("total_capacity"), F.sum("sold").alias("total_attendance")
    )


def attendance_per_game(star: Sales) -> DataFrame:
    """Tickets sold against the capacity of the sections that sold, for each game.

    A section that sold nothing adds no capacity and a game that sold nothing has no row, so this
    overstates how full a game was; ``game_sell_through`` counts every seat offered.
    """
    games = _per_game_attendance(star)
    return games.select(
        "event_date",
        "home_city",
        "total_capacity",
        "total_attendance",
        round_half_away(
            percent("total_attendance", "total_capacity", scale_first=True)
        ).alias("pct_attendance"),
    ).orderBy("event_date", "home_city")


def city_attendance_summary(star: Sales) -> DataFrame:
    """Per host city: games, seated capacity, tickets sold and the average fill per game."""
    games = _per_game_attendance(star)
    return (
        games.groupBy("home_city")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("total_capacity").alias("total_capacity"),
            F.sum("total_attendance").alias("total_attendance"),
            round_half_away(
                F.avg(percent("total_attendance", "total_capacity", scale_first=True))
            ).alias("avg_pct_attendance"),
        )
        .orderBy("home_city")
    )


def event_sales_summary(star: Sales) -> DataFrame:
    """Per-game totals of revenue, tickets, distinct customers and joined fact rows."""
    return star.with_venue().groupBy("event_date", "home_city").agg(
        F.sum("total_spend").alias("total_spend"),
        F.sum("num_tickets").alias("total_tickets"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def weather_sales_correlation(star: Sales) -> DataFrame:
    """Pearson correlation of each weather measure on game day with a game's tickets and revenue.

    Games without a weather row are left out, and each measure counts the games that have it. Without
    two games, or where one side never varies, there is no correlation.
    """
    weather = star.dim_weather.withColumnRenamed("city", "home_city")
    games = event_sales_summary(star).join(weather, ["event_date", "home_city"])
    values = games.select(
        "total_tickets",
        "total_spend",
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in CLEAN_MEASURES])).alias("_m"),
    ).select("_m.*", *[F.when(F.col("_m.value").isNotNull(), F.col(c).cast("double")).alias(c) for c in ("total_tickets", "total_spend")])

    def correlation(sales: str):
        varies = (F.min("value") < F.max("value")) & (F.min(sales) < F.max(sales))
        return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("value", sales))))

    found = values.groupBy("measure").agg(
        F.count("value").alias("games"),
        correlation("total_tickets").alias("tickets_correlation"),
        correlation("total_spend").alias("spend_correlation"),
    )
    # Every measure has a row, even if no game has weather.
    measures = star.dim_weather.sparkSession.createDataFrame([(c,) for c in CLEAN_MEASURES], "measure string")
    return measures.join(found, "measure", "left").fillna(0, ["games"])


def approx_customers_per_event(star: Sales, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per game (HyperLogLog++ with relative error ``rsd``)."""
    return star.with_venue().groupBy("event_date", "home_city").agg(
        F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1))
        .cast("double")
        .alias("approx_customers")
    )


def approx_city_accounts(star: Sales, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyer accounts per host city (HyperLogLog++ with relative error ``rsd``)."""
    return star.with_venue().groupBy("home_city").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_accounts")
    )


def game_capacity(venues: DataFrame) -> DataFrame:
    """Seats offered per game: all distinct sections listed for it in the venue dimension, sold or not."""
    return (
        venues.groupBy("event_date", "home_city")
        .agg(
            F.count(F.lit(1)).alias("sections"),
            F.sum("section_capacity").alias("offered_capacity"),
        )
        .orderBy("event_date", "home_city")
    )


def game_sell_through(star: Sales) -> DataFrame:
    """Tickets sold against every seat offered for each game; unsold games show 0."""
    offered = game_capacity(star.dim_venue).select("event_date", "home_city", "offered_capacity")
    sold = event_sales_summary(star).select("event_date", "home_city", "total_tickets")
    tickets = F.coalesce(F.col("total_tickets"), F.lit(0)).cast("bigint")
    return (
        offered.join(sold, ["event_date", "home_city"], "left")
        .select(
            "event_date",
            "home_city",
            "offered_capacity",
            tickets.alias("tickets_sold"),
            round_half_away(percent(tickets, "offered_capacity", scale_first=True)).alias(
                "sell_through_pct"
            ),
        )
        .orderBy("event_date", "home_city")
    )


def sales_by_season_city(star: Sales) -> DataFrame:
    """Games, tickets, revenue and distinct buyers per season (July to June) and host city."""
    rows = star.with_venue().withColumn("season", season_label("event_date"))
    return (
        rows.groupBy("season", "home_city")
        .agg(
            F.count_distinct("event_date").alias("events"),
            F.sum("num_tickets").alias("total_tickets"),
            F.sum("total_spend").alias("total_spend"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .orderBy("season", "home_city")
    )


def section_price_by_city(star: Sales) -> DataFrame:
    """Realized price per ticket (spend over tickets) for each section in each host city."""
    return (
        star.with_venue()
        .groupBy("home_city", "section")
        .agg(
            F.sum("total_spend").alias("total_spend"),
            F.sum("num_tickets").alias("total_tickets"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select(
            "home_city",
            "section",
            "total_spend",
            "total_tickets",
            round_half_away(ratio("total_spend", "total_tickets")).alias("avg_ticket_price"),
            "lines",
        )
        .orderBy("home_city", "section")
    )


def customer_event_counts(star: Sales, tasks: int | None = None) -> DataFrame:
    """Per account: games attended, fact rows, tickets and spend across the league.

    Rows are grouped by customer id, in ``tasks`` tasks if given (see :func:`account_totals`); only the
    result meets the customer dimension.
    """
    per_id = account_totals(star.sales(), "customer_id", ["num_tickets", "total_spend"], tasks)
    return star.name_accounts(per_id.withColumnRenamed("num_tickets", "total_tickets")).select(
        "acct_id", "events", "lines", "total_tickets", "total_spend"
    )


def top_customers_by_spend(star: Sales, n: int = 20, tasks: int | None = None) -> DataFrame:
    """The ``n`` accounts with the largest total spend, ties broken by account id."""
    ranked = customer_event_counts(star, tasks).orderBy(F.col("total_spend").desc(), "acct_id").limit(n)
    order = Window.orderBy(F.col("total_spend").desc(), "acct_id")
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "acct_id",
        "total_spend",
        "total_tickets",
        "events",
    )


def refund_summary_by_event(star: Sales) -> DataFrame:
    """Per game: refunded lines, tickets and spend beside the game's gross sales.

    A refund line has negative tickets or negative spend. Gross figures sum the positive values,
    refunds the negated negative ones; ``refund_pct`` is refunded over gross spend, in percent.
    """
    tickets = F.col("num_tickets")
    spend = F.col("total_spend")
    per_game = star.with_venue().groupBy("event_date", "home_city").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((tickets < 0) | (spend < 0)).cast("bigint").alias("refund_lines"),
        F.coalesce(F.sum(F.when(tickets > 0, tickets)), F.lit(0)).cast("bigint").alias("gross_tickets"),
        F.coalesce(-F.sum(F.when(tickets < 0, tickets)), F.lit(0)).cast("bigint").alias("refunded_tickets"),
        F.coalesce(F.sum(F.when(spend > 0, spend)), F.lit(0.0)).alias("gross_spend"),
        F.coalesce(-F.sum(F.when(spend < 0, spend)), F.lit(0.0)).alias("refunded_spend"),
    )
    return per_game.withColumn(
        "refund_pct", round_half_away(percent("refunded_spend", "gross_spend"))
    ).orderBy("event_date", "home_city")


def channel_mix_by_weekday(star: Sales) -> DataFrame:
    """Each purchase channel's share of the tickets sold for games on each day of the week."""
    rows = star.name_channels(star.with_date())
    sold = rows.groupBy("weekday", "weekday_name", "purchase_channel").agg(
        F.sum("num_tickets").alias("total_tickets_sold")
    )
    return sold.select(
        "weekday",
        "weekday_name",
        "purchase_channel",
        "total_tickets_sold",
        share_of_group("total_tickets_sold", ["weekday"]).alias("percent_of_weekday_tickets"),
    ).orderBy("weekday", F.col("percent_of_weekday_tickets").desc())


def new_vs_returning_by_season(star: Sales) -> DataFrame:
    """Per season and host city: accounts in their first season with the league against returning ones.

    An account's first season is the earliest season in which it bought for any game with a venue;
    it is new in that season and returning in every later one.
    """
    rows = star.with_venue().select(
        "customer_id", "home_city", season_label("event_date").alias("season")
    )
    seen = rows.select("customer_id", "season", "home_city").distinct()
    first = seen.groupBy("customer_id").agg(F.min("season").alias("first_season"))
    tagged = seen.join(first, "customer_id")
    return (
        tagged.groupBy("season", "home_city")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(F.col("season") == F.col("first_season")).cast("bigint").alias("new_accounts"),
            F.count_if(F.col("season") > F.col("first_season")).cast("bigint").alias("returning_accounts"),
        )
        .withColumn("returning_pct", round_half_away(percent("returning_accounts", "accounts")))
        .orderBy("season", "home_city")
    )


# Sort order of each standard report as (column, descending), used to preview a saved report
# without recomputing it.
REPORT_ORDER = {
    "sales_by_weekday": [("weekday", False)],
    "sales_by_temperature": [("temp_category", False)],
    "section_utilization": [
        ("home_city", False),
        ("section", False),
        ("event_date", False),
        ("percent_full", True),
    ],
    "sales_by_city": [("avg_total_sales_per_event", True)],
    "channel_mix_by_city": [("home_city", False), ("percent_of_city_tickets", True)],
    "repeat_customers_by_city": [("repeat_customer_pct", True)],
    "attendance_per_game": [("event_date", False), ("home_city", False)],
}


def report_order(name: str) -> list:
    """Sort columns of a standard report."""
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in REPORT_ORDER[name]]


STANDARD_REPORTS = {
    "sales_by_weekday": sales_by_weekday,
    "sales_by_temperature": sales_by_temperature,
    "section_utilization": section_utilization,
    "sales_by_city": sales_by_city,
    "channel_mix_by_city": channel_mix_by_city,
    "repeat_customers_by_city": repeat_customers_by_city,
    "attendance_per_game": attendance_per_game,
}
