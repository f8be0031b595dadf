"""Readers and writers for CSV deliveries, weather responses, warehouse tables and synthetic data."""
