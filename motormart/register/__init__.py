"""Counting rules, reports and audits for the vehicle register."""
