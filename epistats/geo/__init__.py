"""Geospatial analyses: neighbouring countries, outbreak clusters and map layers."""
