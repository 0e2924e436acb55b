"""Sinks for publishing warehouse tables."""
