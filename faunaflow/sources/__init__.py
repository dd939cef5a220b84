"""Data sources and sinks: tables, file directories and the web API."""
