"""Output sinks: versioned Parquet tables, CSV exports, the catalog and databases."""
