"""Structured Streaming jobs: incremental cleaning and exactly-once workbook ingestion."""
