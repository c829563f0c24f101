"""Reusable relational building blocks composed from DataFrame operations."""

from turnstile.operators.keys import dense_ids, first_appearance, keep_first
from turnstile.operators.joins import bounded_broadcast, hot_keys, salted_join
from turnstile.operators.aggregates import (
    account_totals,
    event_totals,
    per_event_average,
    share_of_group,
)

__all__ = [
    "account_totals",
    "bounded_broadcast",
    "dense_ids",
    "event_totals",
    "first_appearance",
    "hot_keys",
    "keep_first",
    "per_event_average",
    "salted_join",
    "share_of_group",
]
