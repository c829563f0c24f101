"""Physical plan checks: native expressions, pruned and filtered scans, no all-pairs joins."""

import pytest

from turnstile.plans import clean, reports, star
from turnstile.plans.direct import direct_sales
from turnstile.sources.feeds import FeedPaths, read_tickets


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lazy_star(spark, folder_001):
    return star.build_star(spark, FeedPaths.in_folder(folder_001))


def test_fact_plan_has_no_python_or_cartesian_nodes(lazy_star):
    text = plan_text(lazy_star.fact_ticket_sales)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_fact_scan_reads_only_needed_columns(lazy_star):
    text = plan_text(lazy_star.fact_ticket_sales)
    ticket_scans = [line for line in text.splitlines() if "ticket_sales.parquet" in line]
    assert ticket_scans
    for line in ticket_scans:
        assert "seat" not in line.split("ReadSchema:")[-1]
        assert "exported_at" not in line.split("ReadSchema:")[-1]


def test_weather_window_reaches_the_scan(lazy_star):
    text = plan_text(lazy_star.dim_weather)
    assert "GreaterThanOrEqual(time,2023-11-01)" in text
    assert "LessThanOrEqual(time,2025-05-31)" in text


@pytest.mark.parametrize("name", sorted(reports.STANDARD_REPORTS))
def test_reports_stay_native(lazy_star, name):
    text = plan_text(reports.STANDARD_REPORTS[name](lazy_star))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_customer_numbering_has_no_single_partition_pass_over_accounts(lazy_star):
    text = plan_text(lazy_star.dim_customer)
    # The only single-partition exchange numbers bucket sizes, one row per export file bucket.
    assert text.count("SinglePartition") <= 1


def test_hot_accounts_are_salted_when_customers_are_not_broadcast(spark, folder_01):
    from pyspark.sql import functions as F

    from tests.compare import check_against_sql
    from turnstile.plans import star_sql

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Small inputs would otherwise be coalesced into one partition, hiding how rows spread.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        built = star.build_star(spark, FeedPaths.in_folder(folder_01))
        fact = built.fact_ticket_sales
        text = plan_text(fact)
        assert "SortMergeJoin" in text and "_salt" in text
        check_against_sql(fact, star_sql.FACT_TICKET_SALES_SQL, folder_01)
        hot_id = built.dim_customer.where(F.col("acct_id") == "A0000000100").first().customer_id
        hot = fact.where(F.col("customer_id") == hot_id)
        tasks = hot.select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


WITHOUT_BUYERS = (
    "section_utilization",
    "channel_mix_by_city",
    "attendance_per_game",
    "league_channel_mix",
    "game_sell_through",
)


def ticket_columns(df) -> set[str]:
    """Columns read from the ticket feed, over all its scans."""
    scans = [s for s in df._jdf.queryExecution().executedPlan().collectLeaves().mkString("\n").split("\n") if "ticket_sales.parquet" in s]
    assert len(scans) == 1
    return set(scans[0].split("[", 1)[1].split("]")[0].replace("#", ":").split(","))


@pytest.fixture(scope="module")
def direct(spark, folder_001):
    return direct_sales(star.clean_feeds(spark, FeedPaths.in_folder(folder_001)))


@pytest.mark.parametrize("name", sorted({*reports.STANDARD_REPORTS, *WITHOUT_BUYERS}))
def test_reports_from_feeds_read_the_tickets_once_and_only_used_columns(direct, name):
    columns = {c.split(":")[0].strip() for c in ticket_columns(getattr(reports, name)(direct))}
    assert not columns & {"row", "seat", "ticket_price", "exported_at"}
    assert ("acct_id" in columns) == (name not in WITHOUT_BUYERS)
    assert ("purchase_channel" in columns) == ("channel" in name)


@pytest.mark.parametrize("name", sorted(reports.STANDARD_REPORTS))
def test_reports_from_feeds_join_tickets_only_with_a_broadcast_lookup(direct, name):
    text = plan_text(reports.STANDARD_REPORTS[name](direct))
    for node in ("SortMergeJoin", "ShuffledHashJoin", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_required_ticket_fields_are_typed_once(spark, folder_001):
    text = plan_text(clean.clean_tickets(read_tickets(spark, FeedPaths.in_folder(folder_001).tickets)))
    assert text.count("RLIKE(event_date") == 1
