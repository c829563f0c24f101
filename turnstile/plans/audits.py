"""Data-quality audits of the raw feeds, the cleaning and the star.

Each audit is a single aggregation (or a filter) over a whole table, so it runs at the cost of
one scan plus, at most, one shuffle of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import coerce_date, utc_date
from turnstile.operators.audit import null_profile, row_audit
from turnstile.plans.clean import (
    CLEAN_MEASURES,
    ZERO_FILLED,
    section_fields,
    section_kept,
    ticket_fields,
    ticket_kept,
    kept_tickets,
    type_weather,
    weather_kept,
)

# Largest difference between spend and price times count that is still rounding.
SPEND_TOLERANCE = 0.005


def feed_row_audit_tickets(raw_tickets: DataFrame) -> DataFrame:
    tickets = raw_tickets.select(*[e.alias(n) for n, e in ticket_fields().items()])
    return row_audit(tickets, "tickets", ticket_kept())


def feed_row_audit_sections(raw_sections: DataFrame) -> DataFrame:
    sections = raw_sections.select(*[e.alias(n) for n, e in section_fields().items()])
    return row_audit(sections, "sections", section_kept())


def feed_row_audit_weather(staged_weather: DataFrame) -> DataFrame:
    return row_audit(type_weather(staged_weather), "weather", weather_kept())


def feed_row_audit(raw_tickets: DataFrame, raw_sections: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Rows read, dropped and kept by the cleaning of each feed (``rows_in = dropped + out``)."""
    return (
        feed_row_audit_tickets(raw_tickets)
        .unionByName(feed_row_audit_sections(raw_sections))
        .unionByName(feed_row_audit_weather(staged_weather))
    )


def weather_null_profile(staged_weather: DataFrame) -> DataFrame:
    """Missing values per typed weather measure before filling, and what cleaning does with them."""
    actions = {c: ("filled_zero" if c in ZERO_FILLED else "kept_null") for c in CLEAN_MEASURES}
    return null_profile(type_weather(staged_weather), actions)


def section_key_conflicts(sections: DataFrame) -> DataFrame:
    """Game sections (date, section) held by several cleaned capacity lines."""
    return (
        sections.groupBy("event_date", "section")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("home_city").alias("city_count"),
            F.count_distinct("section_capacity").alias("capacity_count"),
            F.min("line_no").alias("first_line_no"),
        )
        .where(F.col("line_count") > 1)
    )


def duplicate_ticket_lines(raw_tickets: DataFrame) -> DataFrame:
    """Export lines (file, line number) delivered more than once, with their number of copies."""
    return (
        raw_tickets.groupBy("src_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def spend_mismatch_audit(tickets: DataFrame) -> DataFrame:
    """Cleaned lines whose spend differs from price times count by more than rounding."""
    expected = F.col("ticket_price") * F.col("num_tickets")
    return (
        tickets.where(F.col("ticket_price").isNotNull())
        .select(
            "src_file",
            "line_no",
            "ticket_price",
            "num_tickets",
            "total_spend",
            expected.alias("expected_spend"),
            (F.col("total_spend") - expected).alias("difference"),
        )
        .where(F.abs(F.col("difference")) > SPEND_TOLERANCE)
    )


def unmatched_sales_by_event(fact: DataFrame) -> DataFrame:
    """Per game date, fact rows without a venue or without weather, which reports leave out."""
    no_venue = F.col("venue_id").isNull()
    no_weather = F.col("weather_id").isNull()
    return (
        fact.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(no_venue).cast("bigint").alias("no_venue_rows"),
            F.count_if(no_weather).cast("bigint").alias("no_weather_rows"),
            F.coalesce(F.sum(F.when(no_venue, F.col("num_tickets"))), F.lit(0))
            .cast("bigint")
            .alias("no_venue_tickets"),
        )
        .where((F.col("no_venue_rows") > 0) | (F.col("no_weather_rows") > 0))
    )


def late_ticket_lines(raw_tickets: DataFrame) -> DataFrame:
    """Per game date, kept lines whose export (UTC date) came after the game."""
    typed = kept_tickets(raw_tickets)
    days_late = F.datediff(utc_date("exported_at"), F.col("event_date"))
    return (
        typed.withColumn("days_late", days_late)
        .where(F.col("days_late") > 0)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("late_lines"),
            F.sum("num_tickets").alias("late_tickets"),
            F.sum("total_spend").alias("late_spend"),
            F.max("days_late").cast("int").alias("max_days_late"),
        )
    )


def weather_revision_conflicts(weather: DataFrame) -> DataFrame:
    """City days observed more than once: the kept (first) temperature beside the others' range."""
    return (
        weather.groupBy("event_date", "city")
        .agg(
            F.count(F.lit(1)).alias("obs_rows"),
            F.min(F.struct("line_no", "avg_temp_c")).alias("_first"),
            F.min("avg_temp_c").alias("min_avg_temp_c"),
            F.max("avg_temp_c").alias("max_avg_temp_c"),
        )
        .where(F.col("obs_rows") > 1)
        .select(
            "event_date",
            "city",
            "obs_rows",
            F.col("_first.avg_temp_c").alias("kept_avg_temp_c"),
            "min_avg_temp_c",
            "max_avg_temp_c",
        )
    )


def export_file_profile(raw_tickets: DataFrame) -> DataFrame:
    """Per export file: export time, lines, distinct lines, last line and unparseable dates."""
    return (
        raw_tickets.groupBy("src_file")
        .agg(
            F.min("exported_at").alias("exported_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("line_no").alias("distinct_lines"),
            F.max("line_no").alias("max_line_no"),
            F.count_if(coerce_date("event_date").isNull()).cast("bigint").alias("bad_date_lines"),
        )
        .orderBy("exported_at", "src_file")
    )
