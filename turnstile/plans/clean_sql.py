"""Reference SQL (DuckDB dialect) for the cleaning and staging jobs.

Each constant is a query over the raw feeds registered as views named ``ticket_sales``,
``event_sections``, ``weather_obs`` and ``weather_stations``. They restate the cleaning rules
in plain SQL so that the Spark jobs can be checked against an independent engine.
"""

from __future__ import annotations

# Unicode White_Space in RE2 syntax: ASCII controls, next line and the separator categories.
_WS = r"[\t\n\v\f\r\x{85}\p{Z}]"
# A plain decimal number, as the cleaning accepts it.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_MDY = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"

FETCH_START = "2023-11-01"
FETCH_END = "2025-05-31"


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def text_sql(x: str, lower: bool = True, missing: str | None = "nan") -> str:
    out = trim_sql(x)
    if lower:
        out = f"lower({out})"
    if missing is not None:
        out = f"coalesce({out}, '{missing}')"
    return out


def double_sql(x: str) -> str:
    t = trim_sql(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def long_sql(x: str) -> str:
    d = double_sql(x)
    t = trim_sql(x)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(38,9)) AS BIGINT) END)"


def mdy_sql(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_MDY}') "
        f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END)"
    )


def round2_sql(x: str) -> str:
    """Two places, halves away from zero, after a guard rounding to eight places."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,8)), 2) AS DOUBLE)"


TYPED_TICKETS_CTE = f"""
typed_tickets AS (
  SELECT src_file, line_no, exported_at,
         {mdy_sql('event_date')} AS event_date,
         {text_sql('section')} AS section,
         {long_sql('"row"')} AS "row",
         {long_sql('seat')} AS seat,
         {double_sql('ticket_price')} AS ticket_price,
         {text_sql('purchase_channel')} AS purchase_channel,
         {text_sql('acct_id', lower=False)} AS acct_id,
         {long_sql('num_tickets')} AS num_tickets,
         {double_sql('total_spend')} AS total_spend,
         section IS NULL AS section_missing,
         purchase_channel IS NULL AS channel_missing,
         acct_id IS NULL AS acct_missing,
         event_date AS raw_event_date,
         num_tickets AS raw_num_tickets,
         total_spend AS raw_total_spend
  FROM ticket_sales
)"""

CLEAN_TICKETS_CTE = """
clean_tickets AS (
  SELECT src_file, line_no, event_date, section, "row", seat, ticket_price, purchase_channel,
         acct_id, num_tickets, total_spend
  FROM typed_tickets
  WHERE event_date IS NOT NULL AND num_tickets IS NOT NULL AND total_spend IS NOT NULL
)"""

CLEAN_SECTIONS_CTE = f"""
clean_sections AS (
  SELECT line_no, event_date, section, section_capacity, home_city FROM (
    SELECT line_no,
           {mdy_sql('event_date')} AS event_date,
           {text_sql('section')} AS section,
           {long_sql('section_capacity')} AS section_capacity,
           {text_sql('home_city')} AS home_city
    FROM event_sections)
  WHERE event_date IS NOT NULL AND section_capacity IS NOT NULL
)"""

WEATHER_FETCH_CTE = f"""
weather_fetch AS (
  SELECT o.line_no, o.time, o.tavg, o.tmin, o.tmax, o.prcp, o.snow, o.wdir, o.wspd, o.wpgt,
         o.pres, o.tsun, lower({trim_sql('s.city')}) AS city
  FROM weather_obs o JOIN weather_stations s ON o.station_id = s.station_id
  WHERE o.time BETWEEN '{FETCH_START}' AND '{FETCH_END}'
)"""

TYPED_WEATHER_CTE = f"""
typed_weather AS (
  SELECT line_no, CAST(time AS DATE) AS event_date,
         {double_sql('tavg')} AS avg_temp_c,
         {double_sql('tmin')} AS min_temp_c,
         {double_sql('tmax')} AS max_temp_c,
         {double_sql('prcp')} AS precip_mm,
         {double_sql('snow')} AS snow_mm,
         {double_sql('wdir')} AS wind_dir_deg,
         {double_sql('wspd')} AS wind_speed_kmh,
         {double_sql('wpgt')} AS wind_gust_kmh,
         {double_sql('pres')} AS pressure_hpa,
         {double_sql('tsun')} AS sun_hours,
         city
  FROM weather_fetch
)"""

CLEAN_WEATHER_CTE = """
clean_weather AS (
  SELECT line_no, event_date, avg_temp_c, min_temp_c, max_temp_c,
         coalesce(precip_mm, 0.0) AS precip_mm, coalesce(snow_mm, 0.0) AS snow_mm,
         wind_dir_deg, wind_speed_kmh, wind_gust_kmh, pressure_hpa, sun_hours, city
  FROM typed_weather
  WHERE event_date IS NOT NULL AND city IS NOT NULL
)"""

CLEAN_CTES = ",".join(
    [
        TYPED_TICKETS_CTE,
        CLEAN_TICKETS_CTE,
        CLEAN_SECTIONS_CTE,
        WEATHER_FETCH_CTE,
        TYPED_WEATHER_CTE,
        CLEAN_WEATHER_CTE,
    ]
)

CLEAN_TICKETS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean_tickets"

CLEAN_TICKETS_FILLED_SQL = f"""WITH {CLEAN_CTES}
SELECT src_file, line_no, event_date,
       CASE WHEN section_missing THEN 'unknown' ELSE section END AS section,
       coalesce("row", 0) AS "row", coalesce(seat, 0) AS seat,
       coalesce(ticket_price, 0.0) AS ticket_price,
       CASE WHEN channel_missing THEN 'unknown' ELSE purchase_channel END AS purchase_channel,
       CASE WHEN acct_missing THEN 'unknown' ELSE acct_id END AS acct_id,
       num_tickets, total_spend
FROM typed_tickets
WHERE event_date IS NOT NULL AND num_tickets IS NOT NULL AND total_spend IS NOT NULL"""

TICKET_QUARANTINE_SQL = f"""WITH {CLEAN_CTES}
SELECT src_file, line_no,
       CASE WHEN event_date IS NULL THEN 'event_date'
            WHEN num_tickets IS NULL THEN 'num_tickets'
            ELSE 'total_spend' END AS reason,
       raw_event_date, raw_num_tickets, raw_total_spend
FROM typed_tickets
WHERE event_date IS NULL OR num_tickets IS NULL OR total_spend IS NULL"""

CLEAN_SECTIONS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean_sections"

WEATHER_FETCH_SQL = f"WITH {CLEAN_CTES} SELECT * FROM weather_fetch"

CLEAN_WEATHER_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean_weather"

STATION_COVERAGE_SQL = f"""
SELECT s.city, s.station_id, CAST(count(o.line_no) AS BIGINT) AS obs_rows,
       CASE WHEN count(o.line_no) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM weather_stations s
LEFT JOIN weather_obs o
  ON o.station_id = s.station_id AND o.time BETWEEN '{FETCH_START}' AND '{FETCH_END}'
GROUP BY s.city, s.station_id"""
