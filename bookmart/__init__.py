"""Booking analytics on Spark: load, clean, model, test and monitor home-services data."""

__version__ = "0.1.0"
