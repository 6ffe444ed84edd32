"""Data quality audits for the feeds, the stored tables and the joins between them."""
