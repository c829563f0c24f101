"""Reference SQL (DuckDB dialect) for the data-quality audits."""

from __future__ import annotations

from turnstile.plans.clean_sql import CLEAN_CTES, mdy_sql
from turnstile.plans.star_sql import STAR_CTES

FEED_ROW_AUDIT_SQL = f"""WITH {CLEAN_CTES}
SELECT 'tickets' AS feed, (SELECT count(*) FROM ticket_sales) AS rows_in,
       (SELECT count(*) FROM ticket_sales) - (SELECT count(*) FROM clean_tickets) AS rows_dropped,
       (SELECT count(*) FROM clean_tickets) AS rows_out
UNION ALL
SELECT 'sections', (SELECT count(*) FROM event_sections),
       (SELECT count(*) FROM event_sections) - (SELECT count(*) FROM clean_sections),
       (SELECT count(*) FROM clean_sections)
UNION ALL
SELECT 'weather', (SELECT count(*) FROM weather_fetch),
       (SELECT count(*) FROM weather_fetch) - (SELECT count(*) FROM clean_weather),
       (SELECT count(*) FROM clean_weather)"""

_MEASURES = (
    "avg_temp_c",
    "min_temp_c",
    "max_temp_c",
    "precip_mm",
    "snow_mm",
    "wind_dir_deg",
    "wind_speed_kmh",
    "wind_gust_kmh",
    "pressure_hpa",
    "sun_hours",
)

WEATHER_NULL_PROFILE_SQL = f"WITH {CLEAN_CTES} SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{m}' AS column_name, count(*) FILTER (WHERE {m} IS NULL) AS missing_count, "
    f"'{'filled_zero' if m in ('precip_mm', 'snow_mm') else 'kept_null'}' AS action FROM typed_weather"
    for m in _MEASURES
) + ") WHERE missing_count > 0"

SECTION_KEY_CONFLICTS_SQL = f"""WITH {CLEAN_CTES}
SELECT event_date, section, count(*) AS line_count, count(DISTINCT home_city) AS city_count,
       count(DISTINCT section_capacity) AS capacity_count, min(line_no) AS first_line_no
FROM clean_sections GROUP BY event_date, section HAVING count(*) > 1"""

DUPLICATE_TICKET_LINES_SQL = """
SELECT src_file, line_no, count(*) AS copies
FROM ticket_sales GROUP BY src_file, line_no HAVING count(*) > 1"""

SPEND_MISMATCH_AUDIT_SQL = f"""WITH {CLEAN_CTES}
SELECT src_file, line_no, ticket_price, num_tickets, total_spend,
       ticket_price * num_tickets AS expected_spend,
       total_spend - ticket_price * num_tickets AS difference
FROM clean_tickets
WHERE ticket_price IS NOT NULL AND abs(total_spend - ticket_price * num_tickets) > 0.005"""

UNMATCHED_SALES_BY_EVENT_SQL = f"""WITH {STAR_CTES}
SELECT event_date, count(*) AS fact_rows,
       count(*) FILTER (WHERE venue_id IS NULL) AS no_venue_rows,
       count(*) FILTER (WHERE weather_id IS NULL) AS no_weather_rows,
       CAST(coalesce(sum(num_tickets) FILTER (WHERE venue_id IS NULL), 0) AS BIGINT) AS no_venue_tickets
FROM fact_ticket_sales GROUP BY event_date
HAVING count(*) FILTER (WHERE venue_id IS NULL) > 0 OR count(*) FILTER (WHERE weather_id IS NULL) > 0"""

_EXPORT_DAY = "(DATE '1970-01-01' + CAST(floor(epoch(exported_at) / 86400) AS INTEGER))"

LATE_TICKET_LINES_SQL = f"""WITH {CLEAN_CTES},
late AS (
  SELECT event_date, num_tickets, total_spend,
         CAST({_EXPORT_DAY} - event_date AS INTEGER) AS days_late
  FROM typed_tickets
  WHERE event_date IS NOT NULL AND num_tickets IS NOT NULL AND total_spend IS NOT NULL)
SELECT event_date, count(*) AS late_lines, CAST(sum(num_tickets) AS BIGINT) AS late_tickets,
       sum(total_spend) AS late_spend, CAST(max(days_late) AS INTEGER) AS max_days_late
FROM late WHERE days_late > 0 GROUP BY event_date"""

WEATHER_REVISION_CONFLICTS_SQL = f"""WITH {CLEAN_CTES}
SELECT event_date, city, count(*) AS obs_rows,
       max(avg_temp_c) FILTER (WHERE rn = 1) AS kept_avg_temp_c,
       min(avg_temp_c) AS min_avg_temp_c, max(avg_temp_c) AS max_avg_temp_c
FROM (SELECT *, row_number() OVER (PARTITION BY event_date, city ORDER BY line_no) AS rn
      FROM clean_weather)
GROUP BY event_date, city HAVING count(*) > 1"""

EXPORT_FILE_PROFILE_SQL = f"""
SELECT src_file, min(exported_at) AS exported_at, count(*) AS lines,
       count(DISTINCT line_no) AS distinct_lines, max(line_no) AS max_line_no,
       count(*) FILTER (WHERE {mdy_sql('event_date')} IS NULL) AS bad_date_lines
FROM ticket_sales GROUP BY src_file ORDER BY exported_at, src_file"""
