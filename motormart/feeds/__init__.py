"""Normalizers that convert each raw feed into keyed observations and rejected records."""
