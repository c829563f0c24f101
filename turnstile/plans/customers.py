"""What buyer accounts are worth: how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.measures import round_half_away
from turnstile.operators.aggregates import account_totals
from turnstile.operators.ranks import smallest_at
from turnstile.session import materialize

GRADES = 5


def graded(accounts: DataFrame, number: Column) -> Column:
    """Grade from 1 to ``GRADES`` of a whole number by the share of accounts with a smaller one.

    Grade g + 1 begins where at least g fifths of the accounts are smaller, that is, above the value
    that the last of these accounts has. So four exact order statistics grade all accounts, equal values
    alike, without ranking them.
    """
    numbers = accounts.select(number.alias("number"))
    total = numbers.count()
    if not total:
        return F.lit(1)
    limits = smallest_at(numbers, "number", [-(-g * total // GRADES) for g in range(1, GRADES)])
    return sum((F.when(number > limit, 1).otherwise(0) for limit in limits), F.lit(1))


def customer_value_scores(tickets: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every account of the cleaned lines with its last game, games and spend, each graded from 1 to 5.

    Accounts are grouped in ``tasks`` tasks if given (see :func:`account_totals`).
    """
    totals = account_totals(tickets, "acct_id", ["total_spend"], tasks).select(
        "acct_id", "last_game", F.col("events").alias("games"), round_half_away("total_spend").alias("total_spend")
    )
    accounts = materialize(totals)
    return accounts.select(
        "*",
        graded(accounts, F.unix_date("last_game")).alias("recency_score"),
        graded(accounts, F.col("games")).alias("frequency_score"),
        graded(accounts, F.round(F.col("total_spend") * 100).cast("bigint")).alias("spend_score"),
    )
