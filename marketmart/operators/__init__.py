"""Reusable DataFrame operators.

They share two sizing assumptions. Raw rows can be arbitrarily skewed, so they are pre-aggregated
before shuffling. Staged data has at most one row per entity and calendar day, so an entity's
history fits in a task and a table keyed only by day can be broadcast.
"""
