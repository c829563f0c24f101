"""Per-game revenue, tickets and distinct customers, kept current as ticket lines stream in.

The stream keeps one state row per (game, account): its spend, tickets and fact rows. That state
is distributed by key over the state store, so a busy game or a busy account never has to fit
one task, and no watermark is set, so late lines for past games still update their totals. Each
micro-batch emits the pairs it changed; the per-game summary reads the latest value of every
pair and rolls it up, counting accounts as distinct customers (ids and accounts are one to one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.joins import bounded_broadcast
from turnstile.plans import clean
from turnstile.streaming.sinks import read_batches, write_batch
from turnstile.streaming.tickets import DEFAULT_FILES_PER_TRIGGER, read_ticket_stream

PAIR_SCHEMA = (
    "event_date date, home_city string, acct_id string, spend double, tickets bigint, rows bigint"
)


def venue_keys(sections: DataFrame, venues: DataFrame) -> DataFrame:
    """(date, section) -> city rows that have a venue, one per fact row a matching line makes."""
    return sections.select("event_date", "section", "home_city").join(
        venues.select("event_date", "section", "home_city"),
        ["event_date", "section", "home_city"],
        "inner",
    )


def event_sales_stream(
    spark: SparkSession,
    source: str,
    sections: DataFrame,
    venues: DataFrame,
    out: str,
    *,
    files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream ticket lines from ``source`` and return the per-game totals over all input so far.

    ``sections`` and ``venues`` are the cleaned capacity sheet and the venue dimension of the
    batch build; lines are matched to them as the fact table matches them, and lines without a
    venue are left out.
    """
    keys = bounded_broadcast(venue_keys(sections, venues))
    lines = clean.clean_tickets(read_ticket_stream(spark, source, files_per_trigger))
    pairs = (
        lines.join(keys, ["event_date", "section"], "inner")
        .groupBy("event_date", "home_city", "acct_id")
        .agg(
            F.sum("total_spend").alias("spend"),
            F.sum("num_tickets").alias("tickets"),
            F.count(F.lit(1)).alias("rows"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/pairs", batch_id)

    query = (
        pairs.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return event_totals_from_pairs(read_batches(spark, f"{out}/pairs", PAIR_SCHEMA))


def event_totals_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per-game totals from the latest emitted value of each (game, account) pair."""
    latest = pairs.groupBy("event_date", "home_city", "acct_id").agg(
        F.max_by(F.struct("spend", "tickets", "rows"), "batch_id").alias("v")
    )
    return latest.groupBy("event_date", "home_city").agg(
        F.sum("v.spend").alias("total_spend"),
        F.sum("v.tickets").alias("total_tickets"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("v.rows").alias("fact_rows"),
    )
