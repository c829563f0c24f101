"""Weather that arrives after the fact was stored. The rows are made up for the test."""

import datetime as dt
import glob

from turnstile.plans.backfill import StoredSales

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 8)
WEATHER = "event_date date, city string, avg_temp_c double, line_no bigint"


def test_late_weather_touches_only_its_games(spark, tmp_path):
    fact = spark.createDataFrame(
        [(D1, 1, 1, 1, 2), (D1, None, 2, None, 1), (D2, 2, 1, None, 4), (D2, 2, 1, None, 4)],
        "event_date date, venue_id bigint, customer_id bigint, weather_id bigint, num_tickets bigint",
    )
    venues = spark.createDataFrame([(D1, "alder", 1), (D2, "birch", 2)], "event_date date, home_city string, venue_id bigint")
    known = spark.createDataFrame([(D1, "alder", 5.0, 10, 1)], WEATHER + ", weather_id bigint")
    stored = StoredSales(spark, str(tmp_path))
    stored.store(fact, known)
    files = set(glob.glob(f"{tmp_path}/fact/*/*/*.parquet"))

    # An earlier line for a known day, two for a new one, and a city and a day without a game.
    late = spark.createDataFrame(
        [(D1, "alder", 4.0, 7), (D2, "birch", -1.0, 21), (D2, "birch", -2.0, 20), (D2, "alder", 9.0, 22), (D2, None, 0.0, 1)], WEATHER
    )
    assert stored.add_weather(late, venues) == [D2]
    assert {(r.event_date, r.city): (r.weather_id, r.avg_temp_c) for r in stored.weather().collect()} == {
        (D1, "alder"): (1, 4.0), (D2, "birch"): (2, -2.0), (D2, "alder"): (3, 9.0)
    }
    rows = sorted((r.event_date, r.venue_id or 0, r.weather_id or 0, r.num_tickets) for r in stored.fact().collect())
    assert rows == [(D1, 0, 0, 1), (D1, 1, 1, 2), (D2, 2, 2, 4), (D2, 2, 2, 4)]

    after = set(glob.glob(f"{tmp_path}/fact/*/*/*.parquet"))
    assert files < after and all("2025-03-08" in f for f in after - files)
    assert stored.add_weather(late, venues) == []
    assert set(glob.glob(f"{tmp_path}/fact/*/*/*.parquet")) == after
