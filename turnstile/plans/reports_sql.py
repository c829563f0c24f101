"""Reference SQL (DuckDB dialect) for the reports, over the star built in ``star_sql``."""

from __future__ import annotations

from turnstile.plans.clean_sql import round2_sql as r2
from turnstile.plans.star_sql import STAR_CTES


def _event_average(events_sql: str, group_cols: str, order: str, with_price: bool = False) -> str:
    price = f"{r2('avg(S / nullif(T, 0))')} AS avg_ticket_price," if with_price else ""
    return f"""WITH {STAR_CTES},
events AS ({events_sql})
SELECT {group_cols},
       {r2('avg(S)')} AS avg_total_sales_per_event,
       {r2('avg(S / nullif(C, 0))')} AS avg_spend_per_customer,
       {r2('avg(T)')} AS avg_tickets_sold_per_event,
       {r2('avg(CAST(T AS DOUBLE) / nullif(C, 0))')} AS avg_tickets_sold_per_customer,
       {price}
       CAST(sum(T) AS BIGINT) AS total_tickets_all_events
FROM events GROUP BY {group_cols} ORDER BY {order}"""


_TOTALS = "sum(f.total_spend) AS S, sum(f.num_tickets) AS T, count(DISTINCT f.customer_id) AS C"

SALES_BY_WEEKDAY_SQL = _event_average(
    f"""SELECT f.event_date, d.weekday, d.weekday_name, {_TOTALS}
        FROM fact_ticket_sales f JOIN dim_date d ON f.date_id = d.date_id
        GROUP BY f.event_date, d.weekday, d.weekday_name""",
    "weekday, weekday_name",
    "weekday",
)

SALES_BY_WEEKEND_SQL = _event_average(
    f"""SELECT f.event_date, d.is_weekend, {_TOTALS}
        FROM fact_ticket_sales f JOIN dim_date d ON f.date_id = d.date_id
        GROUP BY f.event_date, d.is_weekend""",
    "is_weekend",
    "is_weekend",
)

SALES_BY_MONTH_SQL = f"""WITH {STAR_CTES},
events AS (
  SELECT f.event_date, d.year, d.month, d.month_name, {_TOTALS}
  FROM fact_ticket_sales f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY f.event_date, d.year, d.month, d.month_name)
SELECT year, month, month_name, count(*) AS events,
       {r2('avg(S)')} AS avg_total_sales_per_event,
       {r2('avg(S / nullif(C, 0))')} AS avg_spend_per_customer,
       {r2('avg(T)')} AS avg_tickets_sold_per_event,
       {r2('avg(CAST(T AS DOUBLE) / nullif(C, 0))')} AS avg_tickets_sold_per_customer,
       CAST(sum(T) AS BIGINT) AS total_tickets_all_events
FROM events GROUP BY year, month, month_name ORDER BY year, month"""

SALES_BY_TEMPERATURE_SQL = _event_average(
    f"""SELECT f.event_date, w.avg_temp_c,
               CASE WHEN w.avg_temp_c < 0 THEN 'Below 0°C' ELSE 'Above or equal 0°C' END AS temp_category,
               {_TOTALS}
        FROM fact_ticket_sales f JOIN dim_weather w ON f.weather_id = w.weather_id
        GROUP BY ALL""",
    "temp_category",
    "temp_category",
)

SALES_BY_SNOW_SQL = _event_average(
    f"""SELECT f.event_date, w.snow_mm,
               CASE WHEN w.snow_mm > 0 THEN 'snow' ELSE 'no snow' END AS snow_category,
               {_TOTALS}
        FROM fact_ticket_sales f JOIN dim_weather w ON f.weather_id = w.weather_id
        GROUP BY ALL""",
    "snow_category",
    "snow_category",
)

SALES_BY_CITY_SQL = _event_average(
    f"""SELECT f.event_date, v.home_city, {_TOTALS}
        FROM fact_ticket_sales f JOIN dim_venue v ON f.venue_id = v.venue_id
        GROUP BY f.event_date, v.home_city""",
    "home_city",
    "avg_total_sales_per_event DESC",
    with_price=True,
)

_UTILIZATION = f"""
SELECT f.event_date, v.home_city, v.section, v.section_capacity,
       CAST(sum(f.num_tickets) AS BIGINT) AS total_tickets_sold,
       {r2('CAST(sum(f.num_tickets) AS DOUBLE) / nullif(v.section_capacity, 0) * 100')} AS percent_full
FROM fact_ticket_sales f JOIN dim_venue v ON f.venue_id = v.venue_id
GROUP BY f.event_date, v.home_city, v.section, v.section_capacity"""

SECTION_UTILIZATION_SQL = f"""WITH {STAR_CTES} {_UTILIZATION}
ORDER BY home_city, section, event_date, percent_full DESC NULLS LAST"""

SECTION_UTILIZATION_PREVIEW_SQL = f"""WITH {STAR_CTES} {_UTILIZATION}
ORDER BY home_city, section, event_date, percent_full DESC NULLS LAST, section_capacity
LIMIT 75"""

CHANNEL_MIX_BY_CITY_SQL = f"""WITH {STAR_CTES},
sold AS (
  SELECT v.home_city, ch.purchase_channel, sum(f.num_tickets) AS total_tickets_sold
  FROM fact_ticket_sales f
  JOIN dim_channel ch ON f.channel_id = ch.channel_id
  JOIN dim_venue v ON f.venue_id = v.venue_id
  GROUP BY v.home_city, ch.purchase_channel)
SELECT home_city, purchase_channel, CAST(total_tickets_sold AS BIGINT) AS total_tickets_sold,
       {r2('CAST(total_tickets_sold AS DOUBLE) / nullif(sum(total_tickets_sold) OVER (PARTITION BY home_city), 0) * 100')}
         AS percent_of_city_tickets
FROM sold ORDER BY home_city, percent_of_city_tickets DESC NULLS LAST"""

LEAGUE_CHANNEL_MIX_SQL = f"""WITH {STAR_CTES},
sold AS (
  SELECT ch.purchase_channel, sum(f.num_tickets) AS total_tickets_sold
  FROM fact_ticket_sales f JOIN dim_channel ch ON f.channel_id = ch.channel_id
  GROUP BY ch.purchase_channel)
SELECT purchase_channel, CAST(total_tickets_sold AS BIGINT) AS total_tickets_sold,
       {r2('CAST(total_tickets_sold AS DOUBLE) / nullif(sum(total_tickets_sold) OVER (), 0) * 100')}
         AS percent_of_tickets
FROM sold ORDER BY percent_of_tickets DESC NULLS LAST"""

REPEAT_CUSTOMERS_BY_CITY_SQL = f"""WITH {STAR_CTES},
per_account AS (
  SELECT v.home_city, c.acct_id, count(DISTINCT f.event_date) AS dates
  FROM fact_ticket_sales f
  JOIN dim_venue v ON f.venue_id = v.venue_id
  JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY v.home_city, c.acct_id)
SELECT home_city,
       CAST(count(*) FILTER (WHERE dates > 1) AS BIGINT) AS repeat_customers,
       CAST(count(*) AS BIGINT) AS total_customers,
       {r2('CAST(count(*) FILTER (WHERE dates > 1) AS DOUBLE) / count(*) * 100')} AS repeat_customer_pct
FROM per_account GROUP BY home_city ORDER BY repeat_customer_pct DESC"""

_PER_GAME = """
per_section AS (
  SELECT v.event_date, v.home_city, v.section,
         max(v.section_capacity) AS capacity, sum(f.num_tickets) AS sold
  FROM fact_ticket_sales f JOIN dim_venue v ON f.venue_id = v.venue_id
  GROUP BY v.event_date, v.home_city, v.section),
per_game AS (
  SELECT event_date, home_city, sum(capacity) AS total_capacity, sum(sold) AS total_attendance
  FROM per_section GROUP BY event_date, home_city)"""

ATTENDANCE_PER_GAME_SQL = f"""WITH {STAR_CTES}, {_PER_GAME}
SELECT event_date, home_city, CAST(total_capacity AS BIGINT) AS total_capacity,
       CAST(total_attendance AS BIGINT) AS total_attendance,
       {r2('CAST(100 * total_attendance AS DOUBLE) / nullif(total_capacity, 0)')} AS pct_attendance
FROM per_game ORDER BY event_date, home_city"""

CITY_ATTENDANCE_SUMMARY_SQL = f"""WITH {STAR_CTES}, {_PER_GAME}
SELECT home_city, count(*) AS games, CAST(sum(total_capacity) AS BIGINT) AS total_capacity,
       CAST(sum(total_attendance) AS BIGINT) AS total_attendance,
       {r2('avg(CAST(100 * total_attendance AS DOUBLE) / nullif(total_capacity, 0))')} AS avg_pct_attendance
FROM per_game GROUP BY home_city ORDER BY home_city"""

EVENT_SALES_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT f.event_date, v.home_city, sum(f.total_spend) AS total_spend,
       CAST(sum(f.num_tickets) AS BIGINT) AS total_tickets,
       count(DISTINCT f.customer_id) AS customers, count(*) AS fact_rows
FROM fact_ticket_sales f JOIN dim_venue v ON f.venue_id = v.venue_id
GROUP BY f.event_date, v.home_city"""

GAME_CAPACITY_SQL = f"""WITH {STAR_CTES}
SELECT event_date, home_city, count(*) AS sections,
       CAST(sum(section_capacity) AS BIGINT) AS offered_capacity
FROM dim_venue GROUP BY event_date, home_city ORDER BY event_date, home_city"""

GAME_SELL_THROUGH_SQL = f"""WITH {STAR_CTES},
offered AS (
  SELECT event_date, home_city, sum(section_capacity) AS offered_capacity
  FROM dim_venue GROUP BY event_date, home_city),
sold AS (
  SELECT f.event_date, v.home_city, sum(f.num_tickets) AS total_tickets
  FROM fact_ticket_sales f JOIN dim_venue v ON f.venue_id = v.venue_id
  GROUP BY f.event_date, v.home_city)
SELECT o.event_date, o.home_city, CAST(o.offered_capacity AS BIGINT) AS offered_capacity,
       CAST(coalesce(s.total_tickets, 0) AS BIGINT) AS tickets_sold,
       {r2('CAST(100 * coalesce(s.total_tickets, 0) AS DOUBLE) / nullif(o.offered_capacity, 0)')} AS sell_through_pct
FROM offered o LEFT JOIN sold s ON s.event_date = o.event_date AND s.home_city = o.home_city
ORDER BY o.event_date, o.home_city"""

SALES_BY_SEASON_CITY_SQL = f"""WITH {STAR_CTES},
rows AS (
  SELECT f.*, v.home_city,
         CASE WHEN month(f.event_date) >= 7 THEN year(f.event_date) ELSE year(f.event_date) - 1 END AS y
  FROM fact_ticket_sales f JOIN dim_venue v ON f.venue_id = v.venue_id)
SELECT CAST(y AS VARCHAR) || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season,
       home_city, count(DISTINCT event_date) AS events,
       CAST(sum(num_tickets) AS BIGINT) AS total_tickets, sum(total_spend) AS total_spend,
       count(DISTINCT customer_id) AS customers
FROM rows GROUP BY ALL ORDER BY season, home_city"""

SECTION_PRICE_BY_CITY_SQL = f"""WITH {STAR_CTES}
SELECT v.home_city, v.section, sum(f.total_spend) AS total_spend,
       CAST(sum(f.num_tickets) AS BIGINT) AS total_tickets,
       {r2('sum(f.total_spend) / nullif(sum(f.num_tickets), 0)')} AS avg_ticket_price,
       count(*) AS lines
FROM fact_ticket_sales f JOIN dim_venue v ON f.venue_id = v.venue_id
GROUP BY v.home_city, v.section ORDER BY v.home_city, v.section"""

_CUSTOMER_COUNTS = """
SELECT c.acct_id, count(DISTINCT f.event_date) AS events, count(*) AS lines,
       CAST(sum(f.num_tickets) AS BIGINT) AS total_tickets, sum(f.total_spend) AS total_spend
FROM fact_ticket_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.acct_id"""

CUSTOMER_EVENT_COUNTS_SQL = f"WITH {STAR_CTES} {_CUSTOMER_COUNTS}"

TOP_CUSTOMERS_BY_SPEND_SQL = f"""WITH {STAR_CTES}, counts AS ({_CUSTOMER_COUNTS})
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, acct_id) AS INTEGER) AS rank,
       acct_id, total_spend, total_tickets, events
FROM counts ORDER BY total_spend DESC, acct_id LIMIT 20"""

# Row count of each standard report, as the report suite records it.
REPORT_SUITE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in [
        ("sales_by_weekday", SALES_BY_WEEKDAY_SQL),
        ("sales_by_temperature", SALES_BY_TEMPERATURE_SQL),
        ("section_utilization", SECTION_UTILIZATION_SQL),
        ("sales_by_city", SALES_BY_CITY_SQL),
        ("channel_mix_by_city", CHANNEL_MIX_BY_CITY_SQL),
        ("repeat_customers_by_city", REPEAT_CUSTOMERS_BY_CITY_SQL),
        ("attendance_per_game", ATTENDANCE_PER_GAME_SQL),
    ]
)

REFUND_SUMMARY_BY_EVENT_SQL = f"""WITH {STAR_CTES},
per_game AS (
  SELECT f.event_date, v.home_city, count(*) AS lines,
         count(*) FILTER (WHERE f.num_tickets < 0 OR f.total_spend < 0) AS refund_lines,
         coalesce(sum(f.num_tickets) FILTER (WHERE f.num_tickets > 0), 0) AS gross_tickets,
         coalesce(-sum(f.num_tickets) FILTER (WHERE f.num_tickets < 0), 0) AS refunded_tickets,
         coalesce(sum(f.total_spend) FILTER (WHERE f.total_spend > 0), 0.0) AS gross_spend,
         coalesce(-sum(f.total_spend) FILTER (WHERE f.total_spend < 0), 0.0) AS refunded_spend
  FROM fact_ticket_sales f JOIN dim_venue v ON f.venue_id = v.venue_id
  GROUP BY f.event_date, v.home_city)
SELECT event_date, home_city, lines, CAST(refund_lines AS BIGINT) AS refund_lines,
       CAST(gross_tickets AS BIGINT) AS gross_tickets, CAST(refunded_tickets AS BIGINT) AS refunded_tickets,
       gross_spend, refunded_spend,
       {r2('refunded_spend / nullif(gross_spend, 0) * 100')} AS refund_pct
FROM per_game ORDER BY event_date, home_city"""

CHANNEL_MIX_BY_WEEKDAY_SQL = f"""WITH {STAR_CTES},
sold AS (
  SELECT d.weekday, d.weekday_name, ch.purchase_channel, sum(f.num_tickets) AS total_tickets_sold
  FROM fact_ticket_sales f
  JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_channel ch ON f.channel_id = ch.channel_id
  GROUP BY d.weekday, d.weekday_name, ch.purchase_channel)
SELECT weekday, weekday_name, purchase_channel, CAST(total_tickets_sold AS BIGINT) AS total_tickets_sold,
       {r2('CAST(total_tickets_sold AS DOUBLE) / nullif(sum(total_tickets_sold) OVER (PARTITION BY weekday), 0) * 100')}
         AS percent_of_weekday_tickets
FROM sold ORDER BY weekday, percent_of_weekday_tickets DESC NULLS LAST"""

NEW_VS_RETURNING_BY_SEASON_SQL = f"""WITH {STAR_CTES},
seen AS (
  SELECT DISTINCT f.customer_id, v.home_city,
         CAST(CASE WHEN month(f.event_date) >= 7 THEN year(f.event_date) ELSE year(f.event_date) - 1 END AS VARCHAR)
         || '-' || lpad(CAST((CASE WHEN month(f.event_date) >= 7 THEN year(f.event_date) ELSE year(f.event_date) - 1 END + 1) % 100 AS VARCHAR), 2, '0')
         AS season
  FROM fact_ticket_sales f JOIN dim_venue v ON f.venue_id = v.venue_id),
first AS (SELECT customer_id, min(season) AS first_season FROM seen GROUP BY customer_id)
SELECT s.season, s.home_city, count(*) AS accounts,
       count(*) FILTER (WHERE s.season = f.first_season) AS new_accounts,
       count(*) FILTER (WHERE s.season > f.first_season) AS returning_accounts,
       {r2('CAST(count(*) FILTER (WHERE s.season > f.first_season) AS DOUBLE) / count(*) * 100')} AS returning_pct
FROM seen s JOIN first f ON s.customer_id = f.customer_id
GROUP BY s.season, s.home_city ORDER BY s.season, s.home_city"""

_MEASURES = (
    "avg_temp_c", "min_temp_c", "max_temp_c", "precip_mm", "snow_mm",
    "wind_dir_deg", "wind_speed_kmh", "wind_gust_kmh", "pressure_hpa", "sun_hours",
)


def _correlation(measure: str, sales: str) -> str:
    known = f"FILTER (WHERE {measure} IS NOT NULL)"
    return f"""CASE WHEN min({measure}) < max({measure}) AND min({sales}) {known} < max({sales}) {known}
            THEN corr({measure}, {sales}) END"""


WEATHER_SALES_CORRELATION_SQL = f"""WITH {STAR_CTES},
games AS (
  SELECT e.T, e.S, w.*
  FROM (SELECT f.event_date, v.home_city, sum(f.num_tickets) AS T, sum(f.total_spend) AS S
        FROM fact_ticket_sales f JOIN dim_venue v ON f.venue_id = v.venue_id
        GROUP BY f.event_date, v.home_city) e
  JOIN dim_weather w ON w.event_date = e.event_date AND w.city = e.home_city)
""" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, count({m}) AS games, {_correlation(m, 'T')} AS tickets_correlation, {_correlation(m, 'S')} AS spend_correlation FROM games"
    for m in _MEASURES
)

SALES_WITH_WEATHER_SQL = f"""WITH {STAR_CTES}
SELECT f.event_date, v.home_city, c.acct_id, f.num_tickets, f.total_spend, w.avg_temp_c, w.precip_mm, w.snow_mm
FROM fact_ticket_sales f
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_venue v ON v.venue_id = f.venue_id
LEFT JOIN dim_weather w ON w.weather_id = f.weather_id"""
