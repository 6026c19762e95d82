"""Models that learn expectations from the data instead of relying on manually configured thresholds."""
