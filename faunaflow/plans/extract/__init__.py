"""Extraction from the catalog service into landing files."""
