"""DataFrame-to-DataFrame operators over vote logs: relational blocks, reports, per-item,
per-pair and timeline statistics, data quality, sketches, graphs and strength models."""
