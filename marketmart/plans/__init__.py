"""Batch jobs that write the warehouse tables, from raw ingestion to the daily pipeline."""
