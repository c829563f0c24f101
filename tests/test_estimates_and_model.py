"""Approximate counts within their stated error, and the demand model on a held-out season."""

import pytest
from pyspark.sql import functions as F

from turnstile.plans import reports, star
from turnstile.plans.model import demand_model_metrics, event_demand_model
from turnstile.sources.feeds import FeedPaths


@pytest.fixture(scope="module")
def built(spark, folder_01):
    return star.build_star(spark, FeedPaths.in_folder(folder_01))


def test_approx_customers_per_event_within_five_percent(built):
    exact = reports.event_sales_summary(built).select("event_date", "home_city", "customers")
    approx = reports.approx_customers_per_event(built)
    both = exact.join(approx, ["event_date", "home_city"], "full")
    assert both.count() == exact.count()
    worst = both.select(
        F.max(F.abs(F.col("approx_customers") - F.col("customers")) / F.col("customers"))
    ).first()[0]
    assert worst <= 0.05
    assert both.where(F.col("approx_customers") < 1).count() == 0


def test_approx_city_accounts_within_five_percent(built):
    exact = reports.repeat_customers_by_city(built).select("home_city", "total_customers")
    approx = reports.approx_city_accounts(built)
    both = exact.join(approx, "home_city", "full")
    assert both.count() == exact.count()
    for r in both.collect():
        assert abs(r.approx_accounts - r.total_customers) <= 0.05 * r.total_customers


def test_demand_model_beats_the_mean_on_the_held_out_season(built):
    predictions = event_demand_model(built)
    games = reports.event_sales_summary(built).count()
    assert predictions.count() == games
    assert {r.split for r in predictions.select("split").distinct().collect()} == {"train", "test"}
    metrics = demand_model_metrics(predictions)
    test = predictions.where("split = 'test'")
    mean = predictions.where("split = 'train'").select(F.avg("tickets_sold")).first()[0]
    baseline_mae = test.select(F.avg(F.abs(F.col("tickets_sold") - F.lit(mean)))).first()[0]
    assert metrics["mae"] < baseline_mae
    assert predictions.where(F.col("predicted_tickets") < 0).count() == 0
