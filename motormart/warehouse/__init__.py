"""Star schema dimensions, fact tables, integrity constraints, views and exports."""
