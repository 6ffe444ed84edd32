"""DataFrame operations not built into Spark, designed to stay distributed under key skew."""
