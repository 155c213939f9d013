"""Whole jobs built from the operators (ETL, report runs, entry points)."""
