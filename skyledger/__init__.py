"""Change data capture (CDC) and event log analytics for airline bookings, built on Apache Spark."""

__version__ = "0.1.0"
