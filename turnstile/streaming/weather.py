"""The daily weather dimension, kept current from the observation feed.

A city day is inserted only the first time it is seen; later observations of it, revisions
included, are ignored. Within a micro-batch the observation with the smallest line wins, and new
city days are numbered after the largest id so far in line order, so a feed read in line order
yields exactly the batch dimension, ids included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.joins import bounded_broadcast
from turnstile.operators.keys import dense_ids, keep_first, line_bucket
from turnstile.plans import clean
from turnstile.plans.star import DIM_WEATHER_COLUMNS
from turnstile.plans.weather import DEFAULT_END, DEFAULT_START, station_lookup
from turnstile.streaming.sinks import read_batches, write_batch

RAW_WEATHER_SCHEMA = (
    "line_no bigint, station_id string, time string, tavg string, tmin string, tmax string, "
    "prcp string, snow string, wdir string, wspd string, wpgt string, pres string, tsun string, "
    "fetched_at timestamp"
)
DIM_SCHEMA = (
    "event_date date, avg_temp_c double, min_temp_c double, max_temp_c double, "
    "precip_mm double, snow_mm double, wind_dir_deg double, wind_speed_kmh double, "
    "wind_gust_kmh double, pressure_hpa double, sun_hours double, city string, weather_id bigint"
)


def weather_dimension_stream(
    spark: SparkSession,
    source: str,
    stations: DataFrame,
    out: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    *,
    files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Stream observations from ``source`` into the weather dimension; return it as read back."""
    reader = spark.readStream.schema(RAW_WEATHER_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    obs = reader.parquet(source).where(
        F.col("time").between(start.isoformat(), end.isoformat())
    )
    staged = obs.join(bounded_broadcast(station_lookup(stations)), "station_id", "inner")
    cleaned = clean.clean_weather(staged)
    root = f"{out}/dim_weather"

    def sink(batch: DataFrame, batch_id: int) -> None:
        existing = read_batches(spark, root, DIM_SCHEMA, before=batch_id)
        first = keep_first(batch, ["event_date", "city"], "line_no")
        unseen = first.join(existing.select("event_date", "city"), ["event_date", "city"], "left_anti")
        offset = existing.select(F.coalesce(F.max("weather_id"), F.lit(0))).scalar()
        added = dense_ids(unseen, ["line_no"], "weather_id", line_bucket("line_no"), offset)
        write_batch(added.select(*DIM_WEATHER_COLUMNS), root, batch_id)

    query = (
        cleaned.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_batches(spark, root, DIM_SCHEMA).select(*DIM_WEATHER_COLUMNS)
