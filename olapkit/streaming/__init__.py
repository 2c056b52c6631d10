"""Stream ingestion, materialized-view rollups, replay and live counters."""
