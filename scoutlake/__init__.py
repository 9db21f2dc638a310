"""Football statistics on Apache Spark: from a paginated API to ranking and summary tables."""

__version__ = "0.1.0"
