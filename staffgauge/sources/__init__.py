"""Readers and writers for raw tables, CSV datasets, deliveries, result files and stored tables."""
