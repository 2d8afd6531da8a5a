"""Schemas, typed readers and CSV writers of the three input tables."""
