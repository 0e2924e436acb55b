"""Data quality checks that detect problems before data is loaded or reported."""
