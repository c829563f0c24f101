"""Typing and validation of the three raw feeds.

Each cleaner is one projection of native column expressions followed by a filter, so Spark fuses
the whole step into the scan's code-generated stage and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import coerce_date, strict_date
from turnstile.functions.numbers import coerce_double, coerce_long
from turnstile.functions.text import MISSING_TEXT, normalize_text

CLEAN_TICKET_COLUMNS = (
    "src_file",
    "line_no",
    "event_date",
    "section",
    "row",
    "seat",
    "ticket_price",
    "purchase_channel",
    "acct_id",
    "num_tickets",
    "total_spend",
)
TICKET_REQUIRED = ("event_date", "num_tickets", "total_spend")

CLEAN_SECTION_COLUMNS = ("line_no", "event_date", "section", "section_capacity", "home_city")

# Raw weather measure -> clean column name; units are not converted.
WEATHER_RENAMES = {
    "time": "event_date",
    "tavg": "avg_temp_c",
    "tmin": "min_temp_c",
    "tmax": "max_temp_c",
    "prcp": "precip_mm",
    "snow": "snow_mm",
    "wdir": "wind_dir_deg",
    "wspd": "wind_speed_kmh",
    "wpgt": "wind_gust_kmh",
    "pres": "pressure_hpa",
    "tsun": "sun_hours",
}
CLEAN_MEASURES = tuple(v for k, v in WEATHER_RENAMES.items() if k != "time")
# Measures where a missing value means "none fell": they are filled with 0.
ZERO_FILLED = ("precip_mm", "snow_mm")
CLEAN_WEATHER_COLUMNS = ("line_no", "event_date", *CLEAN_MEASURES, "city")

# Defaults of the optional fill-in variant of ticket cleaning.
TICKET_FILL_DEFAULTS = {
    "ticket_price": 0.0,
    "row": 0,
    "seat": 0,
    "section": "unknown",
    "purchase_channel": "unknown",
    "acct_id": "unknown",
}


def ticket_fields(missing_text: str | None = MISSING_TEXT) -> dict[str, Column]:
    """Typed ticket fields from the raw text columns."""
    return {
        "event_date": coerce_date("event_date"),
        "section": normalize_text("section", missing=missing_text),
        "row": coerce_long("row"),
        "seat": coerce_long("seat"),
        "ticket_price": coerce_double("ticket_price"),
        "purchase_channel": normalize_text("purchase_channel", missing=missing_text),
        "acct_id": normalize_text("acct_id", lower=False, missing=missing_text),
        "num_tickets": coerce_long("num_tickets"),
        "total_spend": coerce_double("total_spend"),
    }


def keep_rows(
    df: DataFrame, passthrough: list[str], fields: dict[str, Column], required: tuple[str, ...]
) -> DataFrame:
    """Project typed ``fields`` and keep the rows where every ``required`` one has a value.

    A plain filter on typed columns is inlined by the optimizer and pushed below the projection
    into the scan, so the typing would run in the scan tasks, before any rebalancing of a scan
    with few partitions. Here the keep test drives a generator (one marker row, or none for a
    dropped line), which no filter is pushed through. The required fields are typed once below it
    and carried up; the others are typed above it, for kept rows only, and columns that a consumer
    does not use are still pruned from the scan.
    """
    typed = df.select("*", *[fields[c].alias(f"_{c}") for c in required])
    usable = F.lit(True)
    for c in required:
        usable = usable & F.col(f"_{c}").isNotNull()
    marked = typed.select("*", F.explode(F.when(usable, F.array(F.lit(True)))).alias("_kept"))
    values = {n: F.col(f"_{n}") if n in required else e for n, e in fields.items()}
    return marked.select(*passthrough, *[e.alias(n) for n, e in values.items()])


def ticket_kept() -> Column:
    """A typed line is kept when its date, ticket count and spend are all usable."""
    out = F.lit(True)
    for c in TICKET_REQUIRED:
        out = out & F.col(c).isNotNull()
    return out


def kept_tickets(raw: DataFrame, missing_text: str | None = MISSING_TEXT) -> DataFrame:
    """Typed lines that have a usable date, ticket count and spend; other raw columns pass through."""
    fields = ticket_fields(missing_text)
    passthrough = [c for c in raw.columns if c not in fields]
    return keep_rows(raw, passthrough, fields, TICKET_REQUIRED)


def clean_tickets(raw: DataFrame) -> DataFrame:
    """Typed, normalized ticket lines, without deduplication or range checks.

    Dates must be month/day/four-digit year; counts must be integral numbers; prices and spend
    plain numbers. Section and channel are trimmed and lower-cased, the account only trimmed, and
    missing text becomes ``nan``. Lines without a date, count or spend are dropped.
    """
    return kept_tickets(raw).select(*CLEAN_TICKET_COLUMNS)


def clean_tickets_filled(raw: DataFrame) -> DataFrame:
    """Ticket cleaning that fills missing optional fields with defaults after the drop.

    A missing price, row or seat becomes 0; a section, channel or account that was NULL in the
    input becomes ``unknown``. Text that was present but blank stays the empty string.
    """
    typed = kept_tickets(raw, missing_text=None)
    return typed.fillna(TICKET_FILL_DEFAULTS).select(*CLEAN_TICKET_COLUMNS)


def ticket_quarantine(raw: DataFrame) -> DataFrame:
    """Every line the ticket cleaning drops, with the first failing field and its raw text."""
    fields = ticket_fields()
    reason = (
        F.when(fields["event_date"].isNull(), F.lit("event_date"))
        .when(fields["num_tickets"].isNull(), F.lit("num_tickets"))
        .when(fields["total_spend"].isNull(), F.lit("total_spend"))
    )
    return raw.select(
        "src_file",
        "line_no",
        reason.alias("reason"),
        F.col("event_date").alias("raw_event_date"),
        F.col("num_tickets").alias("raw_num_tickets"),
        F.col("total_spend").alias("raw_total_spend"),
    ).where(F.col("reason").isNotNull())


QUARANTINE_COLUMNS = (
    "src_file",
    "line_no",
    "reason",
    "raw_event_date",
    "raw_num_tickets",
    "raw_total_spend",
)


def typed_ticket_lines(raw: DataFrame) -> DataFrame:
    """Every raw line typed once, with ``kept``; a dropped one has its first failing field and raw text.

    Staging this table lets the cleaned lines, the quarantine and the row audit all be read from
    one typing pass: ``kept`` lines are exactly ``clean_tickets`` and the others exactly
    ``ticket_quarantine``.
    """
    fields = ticket_fields()
    passthrough = [c for c in raw.columns if c not in fields]
    typed = raw.select(
        *passthrough,
        *[expr.alias(name) for name, expr in fields.items()],
        *[F.col(c).alias(f"raw_{c}") for c in TICKET_REQUIRED],
    )
    # A projection of its own: the typed values are read here, not computed again.
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in TICKET_REQUIRED])
    raw_text = {f"raw_{c}": F.when(~ticket_kept(), F.col(f"raw_{c}")) for c in TICKET_REQUIRED}
    return typed.withColumns(raw_text | {"reason": reason, "kept": ticket_kept()})


def section_fields() -> dict[str, Column]:
    return {
        "event_date": coerce_date("event_date"),
        "section": normalize_text("section"),
        "section_capacity": coerce_long("section_capacity"),
        "home_city": normalize_text("home_city"),
    }


def section_kept() -> Column:
    return F.col("event_date").isNotNull() & F.col("section_capacity").isNotNull()


def clean_sections(raw: DataFrame) -> DataFrame:
    """Typed capacity-sheet lines; lines without a usable date or capacity are dropped.

    A missing section or city is kept as ``nan``. Exact repeats are kept, one row per line.
    """
    fields = section_fields()
    typed = raw.select("line_no", *[expr.alias(n) for n, expr in fields.items()])
    return typed.where(section_kept()).select(*CLEAN_SECTION_COLUMNS)


def type_weather(staged: DataFrame) -> DataFrame:
    """Staged weather with renamed columns, an ISO date and typed (not yet filled) measures."""
    cols = [F.col("line_no"), strict_date("time").alias("event_date")]
    for raw_name, clean_name in WEATHER_RENAMES.items():
        if raw_name != "time":
            cols.append(coerce_double(raw_name).alias(clean_name))
    cols.append(F.col("city"))
    return staged.select(*cols)


def weather_kept() -> Column:
    return F.col("event_date").isNotNull() & F.col("city").isNotNull()


def clean_weather(staged: DataFrame) -> DataFrame:
    """Typed daily weather: precipitation and snow zero-filled, other gaps left NULL.

    Malformed date text is an error rather than a NULL. Rows without a date or city are dropped.
    """
    typed = type_weather(staged)
    filled = typed.fillna(0.0, subset=list(ZERO_FILLED))
    return filled.where(weather_kept()).select(*CLEAN_WEATHER_COLUMNS)
