"""Silver layer: cleaning, profiling, data quality checks and quarantine of raw records."""
