"""Reference SQL (DuckDB dialect) for the star tables, written join by join as the model states.

The fact here follows the literal chain of left joins (capacity lines, venue, weather, date,
channel, customer), which makes it an independent check of the Spark plan's reordered lookups.
"""

from __future__ import annotations

from turnstile.plans.clean_sql import CLEAN_CTES

DIM_CTES = """
dim_date AS (
  SELECT event_date,
         CAST(year(event_date) * 10000 + month(event_date) * 100 + day(event_date) AS INTEGER) AS date_id,
         CAST(day(event_date) AS INTEGER) AS day,
         CAST(month(event_date) AS INTEGER) AS month,
         lower(strftime(event_date, '%B')) AS month_name,
         CAST(year(event_date) AS INTEGER) AS year,
         CAST(isodow(event_date) AS INTEGER) AS weekday,
         lower(strftime(event_date, '%A')) AS weekday_name,
         CAST(CASE WHEN isodow(event_date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         CAST(weekofyear(event_date) AS INTEGER) AS week_of_year
  FROM (SELECT DISTINCT event_date FROM clean_tickets)
),
dim_venue AS (
  SELECT event_date, section, home_city, section_capacity,
         row_number() OVER (ORDER BY first_line) AS venue_id
  FROM (SELECT event_date, section, home_city, section_capacity, min(line_no) AS first_line
        FROM clean_sections GROUP BY event_date, section, home_city, section_capacity)
),
dim_weather AS (
  SELECT event_date, avg_temp_c, min_temp_c, max_temp_c, precip_mm, snow_mm, wind_dir_deg,
         wind_speed_kmh, wind_gust_kmh, pressure_hpa, sun_hours, city,
         row_number() OVER (ORDER BY line_no) AS weather_id
  FROM (SELECT *, row_number() OVER (PARTITION BY event_date, city ORDER BY line_no) AS rn
        FROM clean_weather)
  WHERE rn = 1
),
dim_channel AS (
  SELECT purchase_channel, row_number() OVER (ORDER BY src_file, line_no) AS channel_id
  FROM (SELECT purchase_channel, src_file, line_no,
               row_number() OVER (PARTITION BY purchase_channel ORDER BY src_file, line_no) AS rn
        FROM clean_tickets)
  WHERE rn = 1
),
dim_customer AS (
  SELECT acct_id, row_number() OVER (ORDER BY src_file, line_no) AS customer_id
  FROM (SELECT acct_id, src_file, line_no,
               row_number() OVER (PARTITION BY acct_id ORDER BY src_file, line_no) AS rn
        FROM clean_tickets)
  WHERE rn = 1
),
fact_ticket_sales AS (
  SELECT t.event_date, d.date_id, v.venue_id, c.customer_id, ch.channel_id, w.weather_id,
         t.num_tickets, t.ticket_price, t.total_spend
  FROM clean_tickets t
  LEFT JOIN clean_sections s ON s.event_date = t.event_date AND s.section = t.section
  LEFT JOIN dim_venue v
    ON v.event_date = t.event_date AND v.section = t.section AND v.home_city = s.home_city
  LEFT JOIN dim_weather w ON w.event_date = t.event_date AND w.city = s.home_city
  LEFT JOIN dim_date d ON d.event_date = t.event_date
  LEFT JOIN dim_channel ch ON ch.purchase_channel = t.purchase_channel
  LEFT JOIN dim_customer c ON c.acct_id = t.acct_id
)"""

STAR_CTES = CLEAN_CTES + "," + DIM_CTES

DIM_DATE_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_date"
DIM_VENUE_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_venue"
DIM_WEATHER_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_weather"
DIM_CHANNEL_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_channel"
DIM_CUSTOMER_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customer"
FACT_TICKET_SALES_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_ticket_sales"

# Row count of each star table, in load order, as publishing reports it.
STAR_TABLE_COUNTS_SQL = f"""WITH {STAR_CTES}
SELECT 'dim_venue' AS table_name, (SELECT count(*) FROM dim_venue) AS row_count, 'loaded' AS status
UNION ALL SELECT 'dim_weather', (SELECT count(*) FROM dim_weather), 'loaded'
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date), 'loaded'
UNION ALL SELECT 'dim_channel', (SELECT count(*) FROM dim_channel), 'loaded'
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), 'loaded'
UNION ALL SELECT 'fact_ticket_sales', (SELECT count(*) FROM fact_ticket_sales), 'loaded'"""

FACT_ROWS_BY_YEAR_SQL = f"""WITH {STAR_CTES}
SELECT CAST(year(event_date) AS INTEGER) AS year, count(*) AS fact_rows
FROM fact_ticket_sales GROUP BY 1"""
