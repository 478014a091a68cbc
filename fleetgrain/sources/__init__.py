"""Readers and writers for ping tables, CSV files, stored tables and scratch space."""
