"""Store operators: data-quality checks, ingestion, maintenance, placement, sketches."""
