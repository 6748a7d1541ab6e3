"""Batch jobs that read inputs, apply transformations and publish the results."""
