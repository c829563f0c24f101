"""Reference SQL (DuckDB dialect) for the jobs in ``customers``."""

from __future__ import annotations

from turnstile.plans.clean_sql import CLEAN_CTES
from turnstile.plans.clean_sql import round2_sql as r2


def _score(column: str) -> str:
    return f"CAST(1 + (5 * (rank() OVER (ORDER BY {column}) - 1)) // count(*) OVER () AS INTEGER)"


CUSTOMER_VALUE_SCORES_SQL = f"""WITH {CLEAN_CTES},
accounts AS (
  SELECT acct_id, max(event_date) AS last_game, count(DISTINCT event_date) AS games,
         {r2('sum(total_spend)')} AS total_spend
  FROM clean_tickets GROUP BY acct_id)
SELECT *, {_score('last_game')} AS recency_score, {_score('games')} AS frequency_score,
       {_score('total_spend')} AS spend_score
FROM accounts"""
