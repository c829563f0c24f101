"""Column expressions used by the cleaning, modelling and reporting jobs.

Every function returns a native ``Column``: nothing here evaluates Python per row, so the
expressions stay inside whole-stage code generation.
"""

from turnstile.functions.text import normalize_text, trim_blanks
from turnstile.functions.numbers import coerce_double, coerce_long, is_plain_number
from turnstile.functions.dates import (
    coerce_date,
    date_key,
    iso_weekday,
    month_name,
    season_label,
    strict_date,
    utc_date,
    weekday_name,
)
from turnstile.functions.measures import (
    membership_flag,
    percent,
    ratio,
    round_half_away,
    threshold_bucket,
)

__all__ = [
    "coerce_date",
    "coerce_double",
    "coerce_long",
    "date_key",
    "is_plain_number",
    "iso_weekday",
    "membership_flag",
    "month_name",
    "normalize_text",
    "percent",
    "ratio",
    "round_half_away",
    "season_label",
    "strict_date",
    "threshold_bucket",
    "trim_blanks",
    "utc_date",
    "weekday_name",
]
