"""Readers for the shop database, its catalog, raw CSV files and the out-of-stock feed."""
