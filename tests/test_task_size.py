"""Jobs that group ticket lines give each task a bounded number of them."""

import re

import pytest
from pyspark.sql import functions as F

from turnstile import jobs
from turnstile.operators.aggregates import account_totals
from turnstile.plans import clean, customers, star
from turnstile.sources import feeds

GROUPING_JOBS = [
    "repeat_customers_by_city",
    "export_file_profile",
    "customer_event_counts",
    "top_customers_by_spend",
    "duplicate_ticket_lines",
]


@pytest.mark.parametrize("name", GROUPING_JOBS)
def test_grouped_lines_are_dealt_by_their_number(spark, folder_001, monkeypatch, name):
    monkeypatch.setattr(feeds, "LINES_PER_TASK", 100)
    lines = spark.read.parquet(feeds.FeedPaths.in_folder(folder_001).tickets).count()
    plan = getattr(jobs, name)(spark, folder_001)._jdf.queryExecution().optimizedPlan().toString()
    dealt = [row for row in plan.splitlines() if "RepartitionByExpression [src_file" in row]
    assert dealt and all(row.endswith(f", {-(-lines // 100)}") for row in dealt)


@pytest.mark.parametrize(
    ("name", "account"),
    [("customer_event_counts", "customer_id"), ("top_customers_by_spend", "customer_id"), ("customer_value_scores", "acct_id")],
)
def test_accounts_are_grouped_in_tasks_of_bounded_size(spark, folder_001, monkeypatch, name, account):
    monkeypatch.setattr(feeds, "GROUPS_PER_TASK", 100)
    plans = []

    def noted(df):
        plans.append(df)
        return df

    monkeypatch.setattr(customers, "materialize", noted)
    found = getattr(jobs, name)(spark, folder_001)
    plan = (plans or [found])[0]._jdf.queryExecution().optimizedPlan().toString()
    tasks = -(-spark.read.parquet(feeds.FeedPaths.in_folder(folder_001).tickets).count() // 100)
    # First by account and game, then by account.
    assert re.search(rf"RepartitionByExpression \[{account}#\d+, event_date#\d+\], {tasks}\n", plan)
    assert re.search(rf"RepartitionByExpression \[{account}#\d+\], {tasks}\n", plan)


@pytest.mark.parametrize("tasks", [None, 3])
def test_account_totals(spark, tasks):
    lines = [("a", "2024-01-05", 2), ("a", "2024-01-05", 3), ("a", "2024-02-01", None), ("A", "2024-01-05", 7), ("b", "2024-03-01", None)]
    rows = spark.createDataFrame(lines, "acct_id string, game string, n int").withColumn("event_date", F.to_date("game"))
    found = account_totals(rows, "acct_id", ["n"], tasks).withColumn("last_game", F.col("last_game").cast("string"))
    assert sorted(map(tuple, found.collect())) == [
        ("A", 1, "2024-01-05", 1, 7),
        ("a", 2, "2024-02-01", 3, 5),
        ("b", 1, "2024-03-01", 1, None),
    ]


def test_first_appearances_are_found_without_sorting_lines(spark, folder_001, monkeypatch):
    tickets = clean.clean_tickets(feeds.read_tickets(spark, feeds.FeedPaths.in_folder(folder_001).tickets))
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(star, "materialize", noted)
    star.customer_members(tickets)
    assert plans and "HashAggregate" in plans[0] and "SortAggregate" not in plans[0]


def test_the_jvm_compiles_the_typing_of_ticket_lines(spark, folder_001, capsys):
    # HotSpot leaves methods of over 8,000 bytes to its interpreter.
    raw = feeds.read_tickets(spark, feeds.FeedPaths.in_folder(folder_001).tickets)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        clean.typed_ticket_lines(raw).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
