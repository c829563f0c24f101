"""Runnable jobs: each takes a session and the folder holding the raw feeds.

The folder holds one Parquet table per feed (see ``FeedPaths.in_folder``). Jobs that write
(staging, publishing, streaming, incremental loads) put their output in a new folder under the
session's shared work root (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import audits, backfill, clean, cleaned, customers, direct, incremental, pace, publish, reports, star, weather
from turnstile.session import run_folder, work_root
from turnstile.sources.feeds import (
    FeedPaths,
    grouping_tasks,
    read_sections,
    read_stations,
    read_tickets,
    read_weather_obs,
)


def _feeds(folder: str) -> FeedPaths:
    return FeedPaths.in_folder(folder)


def _star(spark: SparkSession, folder: str) -> star.Star:
    return star.build_star(spark, _feeds(folder), staging=run_folder(spark, "star"))


def _sales(spark: SparkSession, folder: str) -> direct.DirectSales:
    return direct.direct_sales(star.clean_feeds(spark, _feeds(folder)))


def _staged_weather(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(folder)
    return weather.weather_fetch(read_weather_obs(spark, f.weather_obs), read_stations(spark, f.stations))


def _raw_tickets(spark: SparkSession, folder: str, grouped: bool = False) -> DataFrame:
    return read_tickets(spark, _feeds(folder).tickets, grouped=grouped)


def _raw_sections(spark: SparkSession, folder: str) -> DataFrame:
    return read_sections(spark, _feeds(folder).sections)


def _tickets(spark: SparkSession, folder: str, grouped: bool = True) -> DataFrame:
    return clean.clean_tickets(_raw_tickets(spark, folder, grouped))


def _grouping_tasks(spark: SparkSession, folder: str) -> int:
    return grouping_tasks(spark, _feeds(folder).tickets)


def _sections(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_sections(_raw_sections(spark, folder))


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_weather(_staged_weather(spark, folder))


# Cleaning and staging


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed ticket lines, kept and dropped, with their counts; return the kept ones."""
    return cleaned.store_tickets(spark, _raw_tickets(spark, folder), run_folder(spark, "clean_tickets")).kept()


def clean_tickets_filled(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_tickets_filled(_raw_tickets(spark, folder))


def clean_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned capacity lines beside the counts of lines read, dropped and kept."""
    counts = audits.feed_row_audit_sections(_raw_sections(spark, folder))
    return cleaned.store_with_counts(spark, _sections(spark, folder), counts, run_folder(spark, "clean_sections"))


def weather_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the listed stations' weather as a CSV folder and return the staged rows."""
    staged = f"{run_folder(spark, 'weather_fetch')}/staged_weather"
    publish.stage_weather(spark, _feeds(folder), staged)
    return publish.read_staged_weather(spark, staged)


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned weather beside the missing values per measure before filling."""
    missing = audits.weather_null_profile(_staged_weather(spark, folder))
    return cleaned.store_with_counts(spark, _weather(spark, folder), missing, run_folder(spark, "clean_weather"))


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(folder)
    return weather.station_coverage(
        read_weather_obs(spark, f.weather_obs), read_stations(spark, f.stations)
    )


def ticket_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed ticket lines, kept and dropped, with their counts; return the dropped ones."""
    return cleaned.store_tickets(spark, _raw_tickets(spark, folder), run_folder(spark, "ticket_quarantine")).quarantine()


# Star tables


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date(_tickets(spark, folder))


def dim_venue(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_venue(_sections(spark, folder))


def dim_weather(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_weather(_weather(spark, folder))


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_channel(_tickets(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customer(_tickets(spark, folder))


def fact_ticket_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_ticket_sales


# Reports


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_weekday(_sales(spark, folder))


def sales_by_weekend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_weekend(_sales(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_month(_sales(spark, folder))


def sales_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_temperature(_sales(spark, folder))


def sales_by_snow(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_snow(_sales(spark, folder))


def section_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return reports.section_utilization(_sales(spark, folder))


def section_utilization_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.section_utilization_preview(_sales(spark, folder))


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_city(_sales(spark, folder))


def channel_mix_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_mix_by_city(_sales(spark, folder))


def league_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.league_channel_mix(_sales(spark, folder))


def repeat_customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_customers_by_city(_sales(spark, folder))


def attendance_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attendance_per_game(_sales(spark, folder))


def city_attendance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_attendance_summary(_sales(spark, folder))


def event_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_sales_summary(_sales(spark, folder))


def approx_customers_per_event(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_customers_per_event(_sales(spark, folder))


def approx_city_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_city_accounts(_sales(spark, folder))


def game_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.game_capacity(dim_venue(spark, folder))


def game_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    return reports.game_sell_through(_sales(spark, folder))


def sales_by_season_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_season_city(_sales(spark, folder))


def section_price_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.section_price_by_city(_sales(spark, folder))


def customer_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_event_counts(_sales(spark, folder), tasks=_grouping_tasks(spark, folder))


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_spend(_sales(spark, folder), tasks=_grouping_tasks(spark, folder))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_value_scores(_tickets(spark, folder), tasks=_grouping_tasks(spark, folder))


def sales_pace_by_game(spark: SparkSession, folder: str) -> DataFrame:
    return pace.sales_pace_by_game(_raw_tickets(spark, folder, grouped=True))


def weather_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weather_sales_correlation(_sales(spark, folder))


def refund_summary_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refund_summary_by_event(_sales(spark, folder))


def channel_mix_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_mix_by_weekday(_sales(spark, folder))


def new_vs_returning_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_vs_returning_by_season(_sales(spark, folder))


# Audits


def feed_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.feed_row_audit(
        _raw_tickets(spark, folder), _raw_sections(spark, folder), _staged_weather(spark, folder)
    )


def weather_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.weather_null_profile(_staged_weather(spark, folder))


def section_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.section_key_conflicts(_sections(spark, folder))


def duplicate_ticket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_ticket_lines(_raw_tickets(spark, folder, grouped=True))


def spend_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.spend_mismatch_audit(_tickets(spark, folder, grouped=False))


def unmatched_sales_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched_sales_by_event(fact_ticket_sales(spark, folder))


def late_ticket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_ticket_lines(_raw_tickets(spark, folder, grouped=True))


def weather_revision_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.weather_revision_conflicts(_weather(spark, folder))


def export_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.export_file_profile(_raw_tickets(spark, folder, grouped=True))


# Staging, publishing and partitioned storage

STAR_DATABASE = "ticket_star"


def _warehouse(spark: SparkSession) -> str:
    return f"{work_root(spark)}/warehouse/{STAR_DATABASE}"


def _stage_and_build(spark: SparkSession, folder: str, job: str) -> publish.StarBuild:
    run = run_folder(spark, job)
    publish.stage_weather(spark, _feeds(folder), f"{run}/staged_weather")
    return publish.star_build(spark, _feeds(folder), f"{run}/staged_weather", f"{run}/star")


def star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and stage the star; return the staged fact rows as read back."""
    return _stage_and_build(spark, folder, "star_build").load(spark, "fact_ticket_sales")


def star_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star and publish its six tables; return each table's read-back row count."""
    build = _stage_and_build(spark, folder, "star_publish")
    statuses = publish.star_publish(spark, build, STAR_DATABASE, _warehouse(spark))
    return spark.createDataFrame(statuses, publish.PUBLISH_STATUS_SCHEMA)


def star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly full refresh, from raw feeds to six published tables."""
    return publish.star_refresh(
        spark, _feeds(folder), run_folder(spark, "star_refresh"), STAR_DATABASE, _warehouse(spark)
    )


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the star, then run and keep the seven standard reports over the published tables."""
    star_refresh(spark, folder)
    return publish.report_suite(spark, STAR_DATABASE, _warehouse(spark))


def fact_year_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact partitioned by year and return the rows read back from each partition."""
    path = f"{run_folder(spark, 'fact_year_partition_write')}/fact_by_year"
    return publish.fact_year_partition_write(spark, fact_ticket_sales(spark, folder), path)


# Incremental maintenance

# Accounts of lines exported before this instant form the existing customer dimension.
UPSERT_CUTOFF = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
# Export files per incremental load when replaying the whole delivery history.
FILES_PER_LOAD = 64


def customer_dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension of early lines, merged with the accounts of all later lines."""
    raw = _raw_tickets(spark, folder, grouped=True)
    lines = clean.kept_tickets(raw)
    path = f"{run_folder(spark, 'customer_dim_upsert')}/dim_customer"
    return incremental.customer_dim_upsert(spark, lines, UPSERT_CUTOFF, path)


def fact_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every ticket delivery as incremental loads; return the accumulated fact."""
    state = incremental.incremental_load(
        spark,
        _raw_tickets(spark, folder),
        _sections(spark, folder),
        _weather(spark, folder),
        run_folder(spark, "fact_incremental_load"),
        FILES_PER_LOAD,
    )
    return state.table("fact_ticket_sales").select(*star.FACT_COLUMNS)


# Weather fetched from this instant on arrives after the fact was first stored.
LATE_WEATHER_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def fact_weather_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact with early weather, add late weather to it; return its rows with their weather."""
    f, run = _feeds(folder), run_folder(spark, "fact_weather_backfill")
    obs, stations = read_weather_obs(spark, f.weather_obs), read_stations(spark, f.stations)
    late = F.col("fetched_at") >= F.timestamp_seconds(F.lit(int(LATE_WEATHER_CUTOFF.timestamp())))
    early = clean.clean_weather(weather.weather_fetch(obs.where(~late), stations))
    first = star.star_from_clean(replace(star.clean_feeds(spark, f, staging=run), weather=early))
    stored = backfill.StoredSales(spark, f"{run}/sales")
    stored.store(first.fact_ticket_sales, star.numbered_weather(early))
    stored.add_weather(clean.clean_weather(weather.weather_fetch(obs.where(late), stations)), first.dim_venue)
    return backfill.sales_with_weather(replace(first, fact_ticket_sales=stored.fact(), dim_weather=stored.weather()))


# Streams over the feeds


def _stream_source(path: str) -> str:
    from turnstile.streaming.sinks import exact_glob

    return exact_glob(path)


def ticket_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the ticket export lines as a stream; return the cleaned lines."""
    from turnstile.streaming import clean_ticket_stream

    out = run_folder(spark, "ticket_export_stream")
    cleaned, _ = clean_ticket_stream(spark, _stream_source(_feeds(folder).tickets), out)
    return cleaned


def event_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-game totals kept current by streaming the ticket lines."""
    from turnstile.streaming import event_sales_stream as run

    sections = _sections(spark, folder)
    return run(
        spark,
        _stream_source(_feeds(folder).tickets),
        sections,
        star.dim_venue(sections),
        run_folder(spark, "event_sales_stream"),
    )


def weather_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The weather dimension kept current by streaming the observation feed."""
    from turnstile.streaming import weather_dimension_stream

    f = _feeds(folder)
    return weather_dimension_stream(
        spark,
        _stream_source(f.weather_obs),
        read_stations(spark, f.stations),
        run_folder(spark, "weather_feed_stream"),
    )


# Modelling


def event_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the per-game demand model on earlier seasons; predicted and actual tickets per game."""
    from turnstile.plans.model import event_demand_model as fit_and_predict

    return fit_and_predict(_sales(spark, folder))
