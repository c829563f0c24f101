"""Structured Streaming versions of the cleaning, per-game totals and weather dimension."""

from turnstile.streaming.tickets import clean_ticket_stream
from turnstile.streaming.event_sales import event_sales_stream
from turnstile.streaming.weather import weather_dimension_stream

__all__ = ["clean_ticket_stream", "event_sales_stream", "weather_dimension_stream"]
