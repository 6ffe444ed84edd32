"""A Spark warehouse for weekly case counts, daily vaccinations and country profiles."""

__version__ = "0.1.0"
