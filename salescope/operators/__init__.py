"""DataFrame operators: cleaning, enrichment, reports, windows, data quality,
run analytics over event logs, sketches and models."""
