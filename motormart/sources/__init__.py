"""Readers for input tables, SQL databases and landed xlsx, CSV and XML files."""
