"""Spark ML models trained on the marts.

Features are discretized, for example into price bins, quarter hours or weekdays. A single Spark
pass therefore aggregates any number of examples into a bounded number of weighted rows, and the
solver iterates over only those rows.
"""
