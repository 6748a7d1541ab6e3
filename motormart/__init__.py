"""A PySpark data mart for the vehicle market: registrations and economic indicators in one star schema."""

__version__ = "0.1.0"
