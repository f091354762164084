"""Models trained on warehouse data. Each persists its fitted parameters under ``models``."""
