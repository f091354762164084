"""Streaming versions of the warehouse jobs.

Corrections can arrive years late and must not be dropped, so watermarks cannot be used to expire
state. State is kept in the warehouse tables instead, and each micro-batch is merged into the
affected partitions. Every merge is idempotent, which gives exactly-once results.
"""
