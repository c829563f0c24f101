"""Reference SQL (DuckDB dialect) for the job in ``pace``."""

from __future__ import annotations

from turnstile.plans.clean_sql import CLEAN_CTES
from turnstile.plans.clean_sql import round2_sql as r2

SALES_PACE_BY_GAME_SQL = f"""WITH {CLEAN_CTES},
lines AS (
  SELECT event_date, num_tickets, total_spend,
         CAST(event_date - (DATE '1970-01-01' + CAST(floor(epoch(exported_at) / 86400) AS INTEGER)) AS INTEGER) AS days_before
  FROM typed_tickets
  WHERE event_date IS NOT NULL AND num_tickets IS NOT NULL AND total_spend IS NOT NULL),
days AS (SELECT DISTINCT event_date, days_before FROM lines)
SELECT d.event_date, d.days_before,
       CAST(sum(num_tickets) FILTER (WHERE l.days_before = d.days_before) AS BIGINT) AS tickets,
       CAST(sum(num_tickets) FILTER (WHERE l.days_before >= d.days_before) AS BIGINT) AS tickets_so_far,
       {r2('sum(total_spend) FILTER (WHERE l.days_before >= d.days_before)')} AS spend_so_far,
       100.0 * (sum(num_tickets) FILTER (WHERE l.days_before >= d.days_before)) / nullif(sum(num_tickets), 0) AS pct_of_final
FROM days d JOIN lines l ON l.event_date = d.event_date
GROUP BY d.event_date, d.days_before"""
