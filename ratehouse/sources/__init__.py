"""Data sources and sinks: the rate provider, landing zones and stored tables."""
