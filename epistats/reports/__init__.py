"""Reports on the wide view, parameterized by cutoff, indicator, excluded country and row limit."""
