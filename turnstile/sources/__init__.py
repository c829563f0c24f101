"""Reading the raw feeds and writing staged files and tables."""

from turnstile.sources.feeds import (
    FeedPaths,
    SECTION_TEXT_COLUMNS,
    STATION_COLUMNS,
    TICKET_TEXT_COLUMNS,
    WEATHER_MEASURES,
    csv_scan,
    read_sections,
    read_stations,
    read_tickets,
    read_weather_obs,
)
from turnstile.sources.sinks import (
    clustered,
    clustered_write,
    swap_in_table,
    csv_sink,
    partitioned_write,
    table_overwrite,
    typed_load,
)

__all__ = [
    "FeedPaths",
    "SECTION_TEXT_COLUMNS",
    "STATION_COLUMNS",
    "TICKET_TEXT_COLUMNS",
    "WEATHER_MEASURES",
    "clustered",
    "clustered_write",
    "swap_in_table",
    "csv_scan",
    "csv_sink",
    "partitioned_write",
    "read_sections",
    "read_stations",
    "read_tickets",
    "read_weather_obs",
    "table_overwrite",
    "typed_load",
]
