"""Ticket-sales analytics on Spark.

Cleans raw ticket exports, a seating-capacity sheet and a daily weather feed, models them as a star
schema (five dimensions and one fact), publishes the star as tables and reports on it. Every step is a
lazy ``DataFrame -> DataFrame`` function, so Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
