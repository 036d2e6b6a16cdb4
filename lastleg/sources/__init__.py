"""Readers and writers for input tables, CSV exports, stored tables and shared working directories."""
