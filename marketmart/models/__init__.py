"""The star schema: staging models, facts, company history and the calendar."""
