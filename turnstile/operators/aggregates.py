"""Per-event rollups and the event-weighted averages built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.measures import ratio, round_half_away


def event_totals(facts: DataFrame, event_keys: Sequence[str | Column]) -> DataFrame:
    """One row per event: summed spend ``S``, summed tickets ``T`` and distinct customers ``C``.

    The distinct count is exact. Spark plans it as a partial aggregation by event and customer
    followed by a count per event, so a large event never has to hold its rows in one task.
    """
    return facts.groupBy(*event_keys).agg(
        F.sum("total_spend").alias("S"),
        F.sum("num_tickets").alias("T"),
        F.count_distinct("customer_id").alias("C"),
    )


def account_totals(lines: DataFrame, account: str, sums: Sequence[str], tasks: int | None = None) -> DataFrame:
    """One row per account: distinct games ``events``, ``last_game``, number of ``lines`` and the ``sums``.

    Lines are first reduced to one row per account and game, so an account with a large share of all lines
    is spread over many tasks. There may be nearly as many such rows as lines. With ``tasks`` they are dealt
    to that many tasks; Spark would merge shuffle partitions until a task's memory grows with the feed.
    """
    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(tasks, *keys) if tasks else rows

    games = dealt(lines, account, "event_date").groupBy(account, "event_date").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in sums]
    )
    return dealt(games, account).groupBy(account).agg(
        F.count("event_date").alias("events"),
        F.max("event_date").alias("last_game"),
        F.sum("lines").alias("lines"),
        *[F.sum(c).alias(c) for c in sums],
    )


def per_event_average(
    events: DataFrame, group_cols: Sequence[str], *, with_price: bool = False, with_events: bool = False
) -> DataFrame:
    """Event-weighted averages of the per-event totals: a mean of ratios, not a ratio of sums.

    Ratios whose divisor is 0 are NULL and are skipped by the averages. ``with_events`` puts the
    number of events before them.
    """
    measures = [
        round_half_away(F.avg("S")).alias("avg_total_sales_per_event"),
        round_half_away(F.avg(ratio("S", "C"))).alias("avg_spend_per_customer"),
        round_half_away(F.avg("T")).alias("avg_tickets_sold_per_event"),
        round_half_away(F.avg(ratio("T", "C"))).alias("avg_tickets_sold_per_customer"),
    ]
    if with_price:
        measures.append(round_half_away(F.avg(ratio("S", "T"))).alias("avg_ticket_price"))
    measures.append(F.sum("T").cast("bigint").alias("total_tickets_all_events"))
    if with_events:
        measures.insert(0, F.count(F.lit(1)).alias("events"))
    return events.groupBy(*group_cols).agg(*measures)


def share_of_group(value: str, group_cols: Sequence[str]) -> Column:
    """``value`` as a percentage of its group's total (NULL when the total is 0), rounded to 2."""
    total = F.sum(value).over(Window.partitionBy(*group_cols))
    return round_half_away(ratio(value, total) * 100)
