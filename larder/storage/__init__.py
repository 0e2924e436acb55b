"""Storage for data persisted between jobs: the lake layout, its load log, and scratch space."""
