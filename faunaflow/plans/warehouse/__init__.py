"""Warehouse data marts, history, data quality checks and maintenance."""
