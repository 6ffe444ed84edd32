"""Warehouse transformations, written as lazy DataFrame-to-DataFrame functions."""
