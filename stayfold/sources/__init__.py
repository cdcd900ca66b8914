"""Readers and writers for input tables, landing CSV files, stored tables and exports."""
