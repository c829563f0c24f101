"""Continuous cleaning of ticket export lines, with the batch cleaning's exact rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.plans import clean
from turnstile.streaming.sinks import read_batches, write_batch

RAW_TICKET_SCHEMA = (
    "src_file string, line_no bigint, exported_at timestamp, event_date string, section string, "
    "row string, seat string, ticket_price string, purchase_channel string, acct_id string, "
    "num_tickets string, total_spend string"
)
CLEAN_TICKET_SCHEMA = (
    "src_file string, line_no bigint, event_date date, section string, row bigint, seat bigint, "
    "ticket_price double, purchase_channel string, acct_id string, num_tickets bigint, "
    "total_spend double"
)
# Export files taken into one micro-batch, so that a large backlog is worked off in bounded steps.
DEFAULT_FILES_PER_TRIGGER = 1000

QUARANTINE_SCHEMA = (
    "src_file string, line_no bigint, reason string, raw_event_date string, "
    "raw_num_tickets string, raw_total_spend string"
)


def read_ticket_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Ticket export lines as a stream, with the declared raw schema (no inference)."""
    reader = spark.readStream.schema(RAW_TICKET_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def clean_ticket_stream(
    spark: SparkSession,
    source: str,
    out: str,
    *,
    files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> tuple[DataFrame, DataFrame]:
    """Clean every export line arriving at ``source``; return (cleaned, quarantined) as read back.

    Each micro-batch appends its cleaned lines under ``out/clean`` and its dropped lines under
    ``out/quarantine``. Progress is kept in ``out/checkpoint``, so running this again after a stop
    continues where it ended: no line is lost or written twice. Runs until all available input is
    processed.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean.clean_tickets(batch), f"{out}/clean", batch_id)
        write_batch(clean.ticket_quarantine(batch), f"{out}/quarantine", batch_id)

    query = (
        read_ticket_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    cleaned = read_batches(spark, f"{out}/clean", CLEAN_TICKET_SCHEMA).drop("batch_id")
    quarantined = read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
    return cleaned, quarantined
