"""How each game's ticket sales build up as the game approaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import utc_date
from turnstile.functions.measures import percent, round_half_away
from turnstile.plans.clean import kept_tickets


def sales_pace_by_game(raw_tickets: DataFrame) -> DataFrame:
    """Tickets and spend of each game up to each day before it, and the share of its final tickets.

    Lines are summed by game and day first, so a game that sells very well still gives its window no
    more rows than it has days of sales. Days after the game count below nought.
    """
    ahead = F.datediff("event_date", utc_date("exported_at")).cast("int").alias("days_before")
    lines = kept_tickets(raw_tickets).select("event_date", ahead, "num_tickets", "total_spend")
    days = lines.groupBy("event_date", "days_before").agg(F.sum("num_tickets").alias("tickets"), F.sum("total_spend").alias("spend"))
    game = Window.partitionBy("event_date")
    so_far = game.orderBy(F.desc("days_before")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.withColumns({"tickets_so_far": F.sum("tickets").over(so_far), "final": F.sum("tickets").over(game), "spend_so_far": round_half_away(F.sum("spend").over(so_far))})
    return running.select("event_date", "days_before", "tickets", "tickets_so_far", "spend_so_far", percent("tickets_so_far", "final", scale_first=True).alias("pct_of_final"))
