"""A tiny star worked out by hand: all seven standard reports, row by row and in order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.plans import clean, reports, star
from turnstile.plans.weather import STAGED_WEATHER_COLUMNS

# Made-up ticket lines: a padded and upper-cased copy of a section, a missing price, an unsold
# section, a section with no capacity row and an impossible date.
TICKETS = [
    ("3/1/2025", "East", "1", "1", "10", "Web", "a1", "2", "20"),
    ("3/1/2025", " EAST ", "1", "3", "10", "web", " a1", "1", "10"),
    ("3/1/2025", "West", "2", "1", "30", "Gate", "a2", "3", "90"),
    ("3/8/2025", "East", "GA", "1", None, "Web", "a1", "4", "40"),
    ("3/9/2025", "East", "1", "1", "25", "Gate", "a2", "2", "50"),
    ("3/9/2025", "Roof", "1", "1", "5", "Web", "a3", "1", "5"),
    ("2/30/2025", "East", "1", "1", "10", "Web", "a4", "1", "10"),
]
SECTIONS = [
    ("3/1/2025", "East", "10", "Alder"),
    ("3/1/2025", "West", "5", "Alder"),
    ("3/8/2025", "East", "10", "Alder"),
    ("3/8/2025", "West", "5", "Alder"),
    ("3/9/2025", "East", "8", "Birch"),
]
WEATHER = [("2025-03-01", "-2.0", "alder"), ("2025-03-08", "0.0", "alder"), ("2025-03-09", None, "birch")]

D1, D8, D9 = dt.date(2025, 3, 1), dt.date(2025, 3, 8), dt.date(2025, 3, 9)


@pytest.fixture(scope="module")
def tiny(spark):
    raw_tickets = spark.createDataFrame(
        [("f1.csv", i + 2, *r) for i, r in enumerate(TICKETS)],
        "src_file string, line_no bigint, event_date string, section string, row string, "
        "seat string, ticket_price string, purchase_channel string, acct_id string, "
        "num_tickets string, total_spend string",
    )
    raw_sections = spark.createDataFrame(
        [(i + 2, *r) for i, r in enumerate(SECTIONS)],
        "line_no bigint, event_date string, section string, section_capacity string, home_city string",
    )
    staged = spark.createDataFrame(
        [(i + 1, t, tavg, c) for i, (t, tavg, c) in enumerate(WEATHER)],
        "line_no bigint, time string, tavg string, city string",
    )
    # Every other measure is empty.
    staged = staged.select(
        *[
            F.col(c) if c in staged.columns else F.lit(None).cast("string").alias(c)
            for c in STAGED_WEATHER_COLUMNS
        ]
    )
    feeds = star.CleanFeeds(
        tickets=clean.clean_tickets(raw_tickets),
        sections=clean.clean_sections(raw_sections),
        weather=clean.clean_weather(staged),
    )
    return star.star_from_clean(feeds)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_fact_keeps_every_clean_line(tiny):
    fact = tiny.fact_ticket_sales
    assert fact.count() == 6
    assert fact.where("venue_id IS NULL").count() == 1
    assert fact.where("weather_id IS NULL").count() == 1


def test_sales_by_weekday(tiny):
    assert rows(reports.sales_by_weekday(tiny)) == [
        (6, "saturday", 80.0, 50.0, 5.0, 3.5, 10),
        (7, "sunday", 55.0, 27.5, 3.0, 1.5, 3),
    ]


def test_sales_by_temperature(tiny):
    assert rows(reports.sales_by_temperature(tiny)) == [
        ("Above or equal 0°C", 45.0, 45.0, 3.0, 3.0, 6),
        ("Below 0°C", 120.0, 60.0, 6.0, 3.0, 6),
    ]


def test_section_utilization(tiny):
    assert rows(reports.section_utilization(tiny)) == [
        (D1, "alder", "east", 10, 3, 30.0),
        (D8, "alder", "east", 10, 4, 40.0),
        (D1, "alder", "west", 5, 3, 60.0),
        (D9, "birch", "east", 8, 2, 25.0),
    ]


def test_sales_by_city(tiny):
    assert rows(reports.sales_by_city(tiny)) == [
        ("alder", 80.0, 50.0, 5.0, 3.5, 15.0, 10),
        ("birch", 50.0, 50.0, 2.0, 2.0, 25.0, 2),
    ]


def test_channel_mix_by_city(tiny):
    assert rows(reports.channel_mix_by_city(tiny)) == [
        ("alder", "web", 7, 70.0),
        ("alder", "gate", 3, 30.0),
        ("birch", "gate", 2, 100.0),
    ]


def test_repeat_customers_by_city(tiny):
    assert rows(reports.repeat_customers_by_city(tiny)) == [
        ("alder", 1, 2, 50.0),
        ("birch", 0, 1, 0.0),
    ]


def test_attendance_per_game(tiny):
    assert rows(reports.attendance_per_game(tiny)) == [
        (D1, "alder", 15, 6, 40.0),
        (D8, "alder", 10, 4, 40.0),
        (D9, "birch", 8, 2, 25.0),
    ]
