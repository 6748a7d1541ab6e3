"""Dashboard metrics, data quality checks and models computed from the fact tables."""
