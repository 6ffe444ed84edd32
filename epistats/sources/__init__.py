"""Readers that parse landed JSON, CSV, ZIP and GeoJSON files into typed rows."""
