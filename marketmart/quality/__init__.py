"""Data quality checks, and audits for diagnosing check failures."""
