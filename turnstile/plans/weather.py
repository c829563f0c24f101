"""Staging the daily weather of the listed stations from the bulk observation feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.text import normalize_text
from turnstile.operators.joins import bounded_broadcast
from turnstile.sources.feeds import WEATHER_MEASURES

# The fetch window of the two seasons covered by the ticket data.
DEFAULT_START = dt.date(2023, 11, 1)
DEFAULT_END = dt.date(2025, 5, 31)

STAGED_WEATHER_COLUMNS = ("line_no", "time", *WEATHER_MEASURES, "city")


def _window(obs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    # ISO text orders like the date it spells, so the range test runs on the raw column and
    # reaches the Parquet scan as a pushed filter.
    return obs.where(F.col("time").between(start.isoformat(), end.isoformat()))


def station_lookup(stations: DataFrame) -> DataFrame:
    """Stations with their city label trimmed and lower-cased."""
    return stations.select("station_id", normalize_text("city", missing=None).alias("city"))


def weather_fetch(
    obs: DataFrame,
    stations: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Observations of the listed stations inside ``[start, end]``, labelled with their city.

    Stations not in the lookup are ignored; repeated and revised station-days are all kept.
    """
    lookup = bounded_broadcast(station_lookup(stations))
    rows = _window(obs, start, end).join(lookup, "station_id", "inner")
    return rows.select(*STAGED_WEATHER_COLUMNS)


def station_coverage(
    obs: DataFrame,
    stations: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Observation rows per listed station inside the window, with ``ok`` or ``empty``."""
    listed = bounded_broadcast(stations.select("city", "station_id"))
    counts = (
        _window(obs, start, end)
        .join(listed.select("station_id").distinct(), "station_id", "left_semi")
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("obs_rows"))
    )
    n = F.coalesce(F.col("obs_rows"), F.lit(0)).cast("bigint")
    return listed.join(counts, "station_id", "left").select(
        "city",
        "station_id",
        n.alias("obs_rows"),
        F.when(n > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"),
    )
