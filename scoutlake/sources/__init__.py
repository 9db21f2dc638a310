"""Data sources and sinks: the web API, the landing zone and lakehouse tables."""
