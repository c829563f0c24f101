"""Every job with reference SQL returns exactly what the SQL returns over the same feeds."""

import pytest

from tests.compare import check_against_sql
from turnstile import jobs
from turnstile.plans import audits_sql, clean_sql, customers_sql, pace_sql, reports_sql, star_sql

CASES = [
    (jobs.clean_tickets, clean_sql.CLEAN_TICKETS_SQL),
    (jobs.clean_tickets_filled, clean_sql.CLEAN_TICKETS_FILLED_SQL),
    (jobs.clean_sections, clean_sql.CLEAN_SECTIONS_SQL),
    (jobs.weather_fetch, clean_sql.WEATHER_FETCH_SQL),
    (jobs.clean_weather, clean_sql.CLEAN_WEATHER_SQL),
    (jobs.station_coverage, clean_sql.STATION_COVERAGE_SQL),
    (jobs.ticket_quarantine, clean_sql.TICKET_QUARANTINE_SQL),
    (jobs.dim_date, star_sql.DIM_DATE_SQL),
    (jobs.dim_venue, star_sql.DIM_VENUE_SQL),
    (jobs.dim_weather, star_sql.DIM_WEATHER_SQL),
    (jobs.dim_channel, star_sql.DIM_CHANNEL_SQL),
    (jobs.dim_customer, star_sql.DIM_CUSTOMER_SQL),
    (jobs.fact_ticket_sales, star_sql.FACT_TICKET_SALES_SQL),
    (jobs.sales_by_weekday, reports_sql.SALES_BY_WEEKDAY_SQL),
    (jobs.sales_by_weekend, reports_sql.SALES_BY_WEEKEND_SQL),
    (jobs.sales_by_month, reports_sql.SALES_BY_MONTH_SQL),
    (jobs.sales_by_temperature, reports_sql.SALES_BY_TEMPERATURE_SQL),
    (jobs.sales_by_snow, reports_sql.SALES_BY_SNOW_SQL),
    (jobs.section_utilization, reports_sql.SECTION_UTILIZATION_SQL),
    (jobs.section_utilization_preview, reports_sql.SECTION_UTILIZATION_PREVIEW_SQL),
    (jobs.sales_by_city, reports_sql.SALES_BY_CITY_SQL),
    (jobs.channel_mix_by_city, reports_sql.CHANNEL_MIX_BY_CITY_SQL),
    (jobs.league_channel_mix, reports_sql.LEAGUE_CHANNEL_MIX_SQL),
    (jobs.repeat_customers_by_city, reports_sql.REPEAT_CUSTOMERS_BY_CITY_SQL),
    (jobs.attendance_per_game, reports_sql.ATTENDANCE_PER_GAME_SQL),
    (jobs.city_attendance_summary, reports_sql.CITY_ATTENDANCE_SUMMARY_SQL),
    (jobs.event_sales_summary, reports_sql.EVENT_SALES_SUMMARY_SQL),
    (jobs.game_capacity, reports_sql.GAME_CAPACITY_SQL),
    (jobs.game_sell_through, reports_sql.GAME_SELL_THROUGH_SQL),
    (jobs.sales_by_season_city, reports_sql.SALES_BY_SEASON_CITY_SQL),
    (jobs.section_price_by_city, reports_sql.SECTION_PRICE_BY_CITY_SQL),
    (jobs.customer_event_counts, reports_sql.CUSTOMER_EVENT_COUNTS_SQL),
    (jobs.top_customers_by_spend, reports_sql.TOP_CUSTOMERS_BY_SPEND_SQL),
    (jobs.refund_summary_by_event, reports_sql.REFUND_SUMMARY_BY_EVENT_SQL),
    (jobs.channel_mix_by_weekday, reports_sql.CHANNEL_MIX_BY_WEEKDAY_SQL),
    (jobs.new_vs_returning_by_season, reports_sql.NEW_VS_RETURNING_BY_SEASON_SQL),
    (jobs.weather_sales_correlation, reports_sql.WEATHER_SALES_CORRELATION_SQL),
    (jobs.fact_weather_backfill, reports_sql.SALES_WITH_WEATHER_SQL),
    (jobs.customer_value_scores, customers_sql.CUSTOMER_VALUE_SCORES_SQL),
    (jobs.sales_pace_by_game, pace_sql.SALES_PACE_BY_GAME_SQL),
    (jobs.feed_row_audit, audits_sql.FEED_ROW_AUDIT_SQL),
    (jobs.weather_null_profile, audits_sql.WEATHER_NULL_PROFILE_SQL),
    (jobs.section_key_conflicts, audits_sql.SECTION_KEY_CONFLICTS_SQL),
    (jobs.duplicate_ticket_lines, audits_sql.DUPLICATE_TICKET_LINES_SQL),
    (jobs.spend_mismatch_audit, audits_sql.SPEND_MISMATCH_AUDIT_SQL),
    (jobs.unmatched_sales_by_event, audits_sql.UNMATCHED_SALES_BY_EVENT_SQL),
    (jobs.late_ticket_lines, audits_sql.LATE_TICKET_LINES_SQL),
    (jobs.weather_revision_conflicts, audits_sql.WEATHER_REVISION_CONFLICTS_SQL),
    (jobs.export_file_profile, audits_sql.EXPORT_FILE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder_01, job, sql):
    check_against_sql(job(spark, folder_01), sql, folder_01)


ODD_CASES = CASES


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_rows_match_reference_sql(spark, job, sql):
    from tests.conftest import data_root

    folder = f"{data_root()}/odd"
    check_against_sql(job(spark, folder), sql, folder)
