"""Storage layer for job output: published tables and intermediate results on shared storage."""
